"""Jobs that run individual steps of the daily load."""
