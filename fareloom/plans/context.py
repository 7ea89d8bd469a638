"""Default dates and scratch storage helpers shared by the built-in jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.concurrency import run_concurrently
from fareloom.days import ALL_DAYS, ONE_DAY, Days
from fareloom.scratch import new_scratch_folder
from fareloom.sources.landing import write_drop
from fareloom.sources.reader import FolderSources, Sources
from fareloom.sources.tables import FILE_DROPS
from fareloom.warehouse.derived import Fleet
from fareloom.warehouse.stages import Chain, Load
from fareloom.warehouse.store import Table, Warehouse

# The earliest date in the fleet's data.
FIRST_DATE = date(2023, 11, 1)
# The business date that the nightly run loads, and the date on which it runs.
BUSINESS_DATE = date(2024, 1, 15)
RUN_DATE = BUSINESS_DATE + ONE_DAY
# The accounting close date, after late events and files have arrived.
CLOSING_DATE = date(2024, 1, 19)
# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 1, 9)


def open_fleet(spark: SparkSession, folder: str) -> Fleet:
    return Fleet(FolderSources(spark, folder))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared scratch folder."""
    return Warehouse(spark, new_scratch_folder(spark, "warehouse"))


def create_scratch_landing(spark: SparkSession, folder: str) -> str:
    """Write all archived files of both file drops to a new landing folder and return its path."""
    sources = FolderSources(spark, folder)
    landing_dir = new_scratch_folder(spark, "landing")
    write_args = (
        (sources.raw(drop), f"{landing_dir}/{name}")
        for drop, name in FILE_DROPS.items()
    )
    run_concurrently(spark, *(partial(write_drop, *args) for args in write_args))
    return landing_dir


def run_stages(
    sources: Sources, warehouse: Warehouse, *chains: Chain, days: Days = ALL_DAYS
) -> None:
    """Run the given load stages in isolation and publish their tables."""
    with warehouse.run() as run:
        Load(run, sources, days).perform(*chains)


def create_seeded_warehouse(table: Table, df: DataFrame) -> Warehouse:
    """Create a scratch warehouse with ``df`` published as ``table``."""
    warehouse = create_scratch_warehouse(df.sparkSession)
    with warehouse.run() as run:
        run.replace(table, df)
    return warehouse


def published(table: Table, df: DataFrame) -> DataFrame:
    """Publish ``df`` as ``table`` in a scratch warehouse and read it back."""
    return create_seeded_warehouse(table, df).snapshot().read_sorted(table)
