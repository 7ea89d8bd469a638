"""Fuzzy line deduplication using MinHash LSH, exact Jaccard verification and union-find."""

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs, comma_separated
from fareloom.llm import buckets
from fareloom.llm.collisions import find_duplicate_hashes
from fareloom.llm.frames import DOC_KEY, TEXT_EXPR, keyed, stored, unpack_doc
from fareloom.llm.line_shingles import (
    LineSimilarity,
    assign_lsh_buckets,
    filter_similar_pairs,
    build_line_sketches,
)
from fareloom.llm.union_find import find
from fareloom.operators.joins import skew_join, bloom_prefilter

_LINES_EXPR = f"split({TEXT_EXPR}, '\\n')"
_LINE_KEY = [*DOC_KEY, "line_no"]
# The string comparison short-circuits the regex for most lines.
_HAS_CONTENT = r"(line >= '!' OR line RLIKE '\\S')"


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first of each cluster of similar lines.

    Returns every row with its remaining ``text``, ``n_lines`` and ``n_lines_removed``. Lines are
    split on line feeds and ordered by document, then position, so duplicates within a document are
    also removed. Blank lines are always kept. Clusters are connected components of equal or similar
    lines. Every edge is verified exactly; only candidate generation is probabilistic.

    Null and empty texts are unchanged and have zero lines. Duplicate rows get the same result.
    Long lines, null or duplicate IDs, extra columns and empty tables follow the package
    conventions.
    """
    docs = keyed(docs)
    signatures = stored(_compute_line_signatures(docs, similarity))
    members = stored(_filter_shared_buckets(signatures, similarity))
    candidates = stored(
        _fetch_node_lines(members.select("node").distinct(), signatures, docs)
    )
    forest = buckets.find_components(
        members,
        verify=lambda pairs: _verify_pairs(pairs, candidates, similarity),
        sketch=lambda nodes: _materialise_sketches(
            candidates.join(nodes, "node", "left_semi"), similarity
        ),
        percent=similarity.percent,
    )
    return _rebuild_documents(
        docs,
        signatures.select(*_LINE_KEY),
        _find_duplicate_positions(candidates.drop("line"), forest),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position in the corpus."""
    return docs.selectExpr(
        *DOC_KEY, f"posexplode({_LINES_EXPR}) AS (line_no, line)"
    ).filter(_HAS_CONTENT)


def _compute_line_signatures(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one ``node`` per distinct line, with its first position, ``weight`` and ``buckets``.

    ``weight`` is the occurrence count. Exact duplicates are grouped by a 128-bit digest, so each
    signature is computed once. The digest columns are retained until then to avoid another shuffle.
    """
    distinct_lines = (
        _explode_lines(docs)
        .groupBy(
            *exprs("xxhash64(line) AS digest_low", "xxhash64(1, line) AS digest_high")
        )
        .agg(
            *exprs(
                f"min(struct({comma_separated(_LINE_KEY)}, line)) AS first",
                "count(*) AS weight",
            )
        )
        .select("digest_low", "digest_high", "first.*", "weight")
    )
    return assign_lsh_buckets(distinct_lines, similarity).selectExpr(
        "monotonically_increasing_id() AS node", *_LINE_KEY, "buckets", "weight"
    )


def _filter_shared_buckets(
    signatures: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return one row per ``node`` and ``bucket``, excluding singleton buckets."""
    duplicate_hashes = find_duplicate_hashes(
        signatures.select("buckets"), signatures.count() * similarity.bands
    )
    shared_buckets = stored(duplicate_hashes.toDF("bucket"))
    members = signatures.selectExpr("explode(buckets) AS bucket", "node", "weight")
    return skew_join(
        bloom_prefilter(members, shared_buckets, "bucket"),
        shared_buckets,
        ["bucket"],
        "left_semi",
    )


def _fetch_node_lines(
    nodes: DataFrame, signatures: DataFrame, docs: DataFrame
) -> DataFrame:
    """Look up the position and ``line`` text of the given ``nodes``."""
    positions = stored(
        bloom_prefilter(signatures, nodes, "node")
        .join(nodes, "node")
        .select("node", *_LINE_KEY)
    )
    lines = bloom_prefilter(
        _explode_lines(bloom_prefilter(docs, positions, "doc_key")),
        positions,
        *_LINE_KEY,
    )
    return positions.join(lines.dropDuplicates(_LINE_KEY), _LINE_KEY)


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    line_pairs = buckets.join_pair_attributes(pairs, candidates, "line")
    return filter_similar_pairs(line_pairs, similarity).select("one", "other")


def _materialise_sketches(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    return stored(build_line_sketches(lines, similarity))


def _find_duplicate_positions(positions: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the positions of all lines except the first in each connected component."""
    position_sql = f"struct({comma_separated(_LINE_KEY)})"
    with_roots = find(positions, forest, "node", "root")
    first_positions = with_roots.groupBy("root").agg(
        *exprs(f"min({position_sql}) AS first")
    )
    return skew_join(
        with_roots, first_positions, ["root"], "inner", where=f"{position_sql} != first"
    ).select(*_LINE_KEY)


def _rebuild_documents(
    docs: DataFrame, first_occurrences: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Rebuild documents from blank lines and the ``first_occurrences`` not in ``duplicates``."""
    line_flags = first_occurrences.selectExpr("*", "true AS stays").union(
        duplicates.selectExpr("*", "false")
    )
    collect_line_nos = "collect_list(line_no) FILTER (WHERE {})".format
    # A document's lines are spread across tasks, so map-side aggregation wouldn't shrink the shuffle.
    by_document = line_flags.repartition(*DOC_KEY).groupBy(*DOC_KEY)
    retained_line_nos = by_document.agg(
        *exprs(
            f"array_except({collect_line_nos('stays')}, {collect_line_nos('NOT stays')}) AS kept"
        )
    )
    blank_line_nos_sql = (
        f"array_compact(transform(lines, (line, n) -> IF({_HAS_CONTENT}, NULL, n)))"
    )
    docs_with_lines = (
        skew_join(docs, retained_line_nos, DOC_KEY)
        .selectExpr(
            "doc", "kept", f"IF({TEXT_EXPR} = '', array(), {_LINES_EXPR}) AS lines"
        )
        .selectExpr(
            "doc",
            "lines",
            f"sort_array(concat(nvl(kept, array()), {blank_line_nos_sql})) AS kept",
        )
    )
    return unpack_doc(
        docs_with_lines,
        text="nvl2(doc.text, array_join(transform(kept, n -> lines[n]), '\\n'), NULL)",
        n_lines="BIGINT(size(lines))",
        n_lines_removed="BIGINT(size(lines) - size(kept))",
    )
