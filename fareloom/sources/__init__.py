"""Data sources: operational tables, a relational database and two file drops."""
