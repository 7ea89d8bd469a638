"""CLI entry point for ``python -m fareloom`` and ``spark-submit``."""

from fareloom.cli import main

main()
