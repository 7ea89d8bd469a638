"""Data quality checks for landing files: inventory, listing dates and control totals."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.functions.money import money_sum
from fareloom.functions.text import words
from fareloom.functions.times import infer_date_from_month_day
from fareloom.operators.layout import with_pushdown_barrier
from fareloom.sources.payments import parse_payments


def _union_landing_files(files_by_folder: Mapping[str, DataFrame]) -> DataFrame:
    tagged_files = (
        files.selectExpr(f"'{folder}' AS folder", "*")
        for folder, files in files_by_folder.items()
    )
    return reduce(DataFrame.unionByName, tagged_files)


def build_file_inventory(files_by_folder: Mapping[str, DataFrame]) -> DataFrame:
    """Count files, bytes, empty files and resent files per folder and load date.

    Files are compared by SHA-256 digest to avoid shuffling their contents. Duplicates are
    pre-aggregated by day before finding each digest's first load date.
    """
    digest_counts = (
        _union_landing_files(files_by_folder)
        .selectExpr(
            "folder",
            "to_date(modified_at) AS load_date",
            "octet_length(body) AS bytes",
            "unhex(sha2(body, 256)) AS digest",
        )
        .groupBy("folder", "digest", "bytes", "load_date")
        .agg(*exprs("count(*) AS copies"))
        .selectExpr(
            "*",
            "load_date = min(load_date) OVER (PARTITION BY folder, digest) AS is_new",
        )
    )
    return digest_counts.groupBy("folder", "load_date").agg(
        *exprs(
            "sum(copies) AS file_cnt",
            "sum(copies * bytes) AS byte_cnt",
            "sum(IF(bytes = 0, copies, 0)) AS empty_cnt",
            "sum(IF(bytes = 0, 0, copies - IF(is_new, 1, 0))) AS resent_cnt",
        )
    )


def check_listing_dates(
    files_by_folder: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    """Infer each file's date from its directory listing and compare it to the modification date.

    A listing line has no year and ends with the month, day, time and file name.
    """
    files = with_pushdown_barrier(
        _union_landing_files(files_by_folder), fields=words("listing")
    )
    date_expr = infer_date_from_month_day(
        "try_element_at(fields, -4)", "try_element_at(fields, -3)", run_date
    )
    return files.selectExpr("*", f"{date_expr} AS listed_date").selectExpr(
        "folder",
        "file_name",
        "listed_date",
        "listed_date <=> to_date(modified_at) AS agrees",
    )


def compute_payment_file_totals(files: DataFrame) -> DataFrame:
    """Compute control totals per payment file for reconciliation with the bank statement."""
    valid_dt_expr = "IF(reason IS NULL, transaction_dt, NULL)"
    return (
        parse_payments(files, keep_empty_files=True)
        .groupBy("file_name", "load_date")
        .agg(
            *exprs(
                f"count({valid_dt_expr}) AS valid_cnt",
                "count_if(reason IS NOT NULL AND line_num IS NOT NULL) AS rejected_cnt",
                f"count_if(to_date({valid_dt_expr}) < load_date) AS late_cnt",
                f"{money_sum('IF(reason IS NULL, transaction_amt, NULL)')} AS amount",
                f"min({valid_dt_expr}) AS first_dt",
                f"max({valid_dt_expr}) AS last_dt",
            )
        )
    )
