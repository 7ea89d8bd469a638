"""Discovery of the built-in jobs and their reference SQL."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    subpackages = (
        info.name for info in pkgutil.iter_modules([str(_PLANS_DIR)]) if info.ispkg
    )
    return {
        name: function
        for module in (
            import_module(f"{__package__}.{subpackage}.queries")
            for subpackage in subpackages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_definitions() -> dict[str, str]:
    """Map each ``.sql`` file's stem to its text. Queries can reference each other by stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
    }


def build_reference_sql(name: str) -> str:
    """Build one DuckDB query for ``name`` over the source tables, with its dependencies as CTEs."""
    definitions = sql_definitions()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[cte_name]):
            if table in definitions and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{definitions[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
