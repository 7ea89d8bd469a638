"""Exact deduplication by 128-bit content hash, using only DataFrame operations.

Rows are grouped by both the hash and the bytes of their text, so hash collisions never produce
false duplicates. Map-side aggregation collapses duplicates before the shuffle.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.columns import exprs
from fareloom.llm.frames import TEXT_BYTES_EXPR, stored, unpack_doc
from fareloom.operators.joins import skew_join

KeepPolicy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def mark_exact_copies(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Annotate each row with its duplicate group's ``keep_id`` and ``group_size``, and ``kept``.

    Each group keeps its smallest or largest id; a null id is kept only if there is no other. Null
    and empty texts are equal. Duplicate rows each count in ``group_size`` and get the same result.
    Other columns and empty tables follow the package conventions.
    """
    hashed = _add_content_digest(docs, keep, content_hash)
    by_content = hashed.groupBy("digest", "content")
    agg_exprs = exprs(
        "min_by(doc.doc_id, precedence) AS keep_id", "count(*) AS group_size"
    )
    groups = stored(by_content.agg(*agg_exprs).drop("content"))
    collisions = stored(
        groups.groupBy("digest").count().filter("count > 1").select("digest")
    )

    # Only rows with a hash collision need the full content in the join key.
    marked = skew_join(
        hashed, groups.join(collisions, "digest", "left_anti"), ["digest"], "inner"
    )
    if not collisions.isEmpty():
        collision_rows = skew_join(hashed, collisions, ["digest"], "left_semi")
        collision_groups = collision_rows.groupBy("digest", "content").agg(*agg_exprs)
        marked = marked.unionByName(
            skew_join(collision_rows, collision_groups, ["digest", "content"], "inner")
        )
    return unpack_doc(
        marked,
        keep_id="keep_id",
        group_size="group_size",
        kept="doc.doc_id <=> keep_id",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return exactly one row per distinct text: the one that ``mark_exact_copies`` keeps.

    Ties between rows with the same id and text are broken deterministically by the other columns.
    """
    tiebreaker = F.to_json(F.col("doc").withField("text", F.col("doc.text").isNull()))
    return (
        _add_content_digest(docs, keep, content_hash)
        # The text is already in the grouping key, so blank it here to avoid shuffling it twice.
        .withColumn("rest", F.col("doc").withField("text", F.expr("left(doc.text, 0)")))
        .groupBy("digest", "content")
        .agg(F.min_by("rest", F.struct("precedence", tiebreaker)).alias("rest"))
        .withColumn(
            "doc",
            F.col("rest").withField("text", F.expr("rest.text || STRING(content)")),
        )
        .select("doc.*")
    )


def _add_content_digest(
    docs: DataFrame, keep: KeepPolicy, content_hash: ContentHash
) -> DataFrame:
    """Add ``content``, its ``digest``, and a ``precedence`` that is lowest for the row to keep."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    rank = "doc.doc_id" if keep == "smallest" else "~doc.doc_id"
    return (
        docs.selectExpr("struct(*) AS doc")
        .selectExpr(
            "doc",
            f"{TEXT_BYTES_EXPR} AS content",
            f"(doc.doc_id IS NULL, {rank}) precedence",
        )
        .withColumn("digest", content_hash(F.col("content")))
    )
