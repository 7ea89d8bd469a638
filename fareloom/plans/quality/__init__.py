"""Data quality jobs."""
