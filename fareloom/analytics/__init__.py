"""Analytics beyond the four reports. Input DataFrames must have trimmed string columns."""
