import pytest
from pyspark.sql import functions as F

from fareloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies, md5_bytes
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import bag, make_df

LONG_TEXT = "x" * 3_000_000
ROWS = [
    *[
        (5, "same"),
        (-2, "same"),
        (9, "same"),
        (None, "same"),
        (3, "Same"),
        (4, "same "),
    ],
    *[(6, None), (7, ""), (8, "twice"), (8, "twice"), (None, "no id")],
    *[(10, LONG_TEXT), (11, LONG_TEXT), (12, LONG_TEXT[:-1] + "y")],
]


# Using length as the hash forces collisions between different texts.
@pytest.mark.parametrize("content_hash", [md5_bytes, F.length])
def test_marks_duplicates_in_edge_case_rows_despite_hash_collisions(
    spark, content_hash
):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    result = mark_exact_copies(docs_df, "largest", content_hash).collect()
    assert bag(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in result
    ) == bag(
        [
            *[
                (5, 9, 4, False),
                (-2, 9, 4, False),
                (9, 9, 4, True),
                (None, 9, 4, False),
            ],
            *[(3, 3, 1, True), (4, 4, 1, True), (6, 7, 2, False), (7, 7, 2, True)],
            *[(8, 8, 2, True), (8, 8, 2, True), (None, None, 1, True)],
            *[(10, 11, 2, False), (11, 11, 2, True), (12, 12, 1, True)],
        ]
    )
    assert_columns_preserved(result, "kept")


@pytest.mark.parametrize("content_hash", [md5_bytes, F.length])
def test_keeps_one_unchanged_row_per_distinct_text(spark, content_hash):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df, content_hash=content_hash)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert bag(deduplicated_df.select("doc_id", "text")) == bag(
        ROWS[n] for n in (1, 4, 5, 6, 8, 10, 11, 13)
    )


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "text", "b"), (1, "text", "a")]
    for ordered_rows in (rows, rows[::-1]):
        docs_df = make_df(
            spark, "doc_id long, text string, source string", ordered_rows
        )
        assert drop_exact_duplicates(docs_df).collect() == [(1, "text", "a")]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        mark_exact_copies(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )
