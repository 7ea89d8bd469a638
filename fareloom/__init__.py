"""Fareloom: a PySpark warehouse and analytics library for taxi fleet data."""

__version__ = "0.1.0"
