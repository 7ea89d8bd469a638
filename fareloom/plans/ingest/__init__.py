"""Data ingestion and export jobs."""
