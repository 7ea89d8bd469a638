"""Compare jobs that can be expressed in SQL with their reference ``.sql`` files."""

import pytest

from fareloom.llm import queries
from tests.llm.support import run_sql
from tests.support import assert_same_table, get_sample_folder


@pytest.mark.parametrize(
    "name", ["archive_round_trip", "benchmark_contamination", "exact_copies"]
)
def test_matches_reference_sql_on_sample_data(spark, name):
    folder = get_sample_folder("sf0.01")
    sql = queries.read_reference_sql(name)
    assert_same_table(
        getattr(queries, name)(spark, folder).toArrow(), run_sql(folder, sql)
    )
