"""Warehouse table definitions, transformations and load jobs."""
