"""Tests for line signatures and similarity. All texts are synthetic."""

import random

import pytest

from fareloom.llm.frames import keyed, stored
from fareloom.llm.line_dedup import _compute_line_signatures
from fareloom.llm.line_shingles import (
    LineSimilarity,
    filter_similar_pairs,
    build_line_sketches,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_random_text,
    make_similarity_predicate,
)
from tests.llm.test_line_dedup import shingles
from tests.support import bag, make_df
from tests.test_scale import get_executed_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


def buckets(spark, lines: list[str], similarity: LineSimilarity) -> list[list[int]]:
    signatures_df = _compute_line_signatures(
        keyed(documents(spark, enumerate(lines))), similarity
    )
    return [
        line_buckets
        for _, line_buckets in sorted(
            signatures_df.select("doc_key", "buckets").collect()
        )
    ]


def test_signatures_use_one_shuffle_and_jit_compilable_codegen(spark, configure):
    docs = stored(documents(spark, [(1, "one line")]))
    configure("spark.sql.adaptive.enabled", "false")
    signatures_df = _compute_line_signatures(keyed(docs), LineSimilarity())
    plan = get_executed_plan(signatures_df).toString()
    assert "lambda" not in plan
    assert plan.count("Exchange") == 1
    stages = signatures_df._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
    ]
    assert 0 < min(method_sizes) <= max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def test_equal_shingle_sets_get_same_buckets_regardless_of_line_length(spark):
    pattern = generate_random_text(random.Random(1), 10, "abcdé的😀")
    lengths = range(len(pattern) + 7, 4 * len(pattern))
    lines = [(pattern * 6)[length % 11 :][:length] for length in lengths]
    assert len({frozenset(shingles(line)) for line in lines}) == 1
    first, *others = buckets(spark, lines, LineSimilarity())
    assert others == [first] * (len(lines) - 1)


@pytest.mark.parametrize("bands, rows_per_band", [(12, 4), (20, 5)])
def test_band_collision_rate_matches_independent_permutations(
    spark, bands, rows_per_band
):
    rng, num_pairs = random.Random(2), 500
    cases = [(count, jaccard) for count in (10, 100, 500) for jaccard in (0.3, 0.8)]
    lines = []
    for count, jaccard in cases:
        for _ in range(num_pairs):
            line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count + 7))
            lines += [line, line[: round(jaccard * count) + 7]]
    bucket_iter = iter(
        buckets(spark, lines, LineSimilarity(bands=bands, rows_per_band=rows_per_band))
    )
    for _, jaccard in cases:
        collisions = [
            len(set(next(bucket_iter)) & set(next(bucket_iter)))
            for _ in range(num_pairs)
        ]
        collision_prob = jaccard**rows_per_band
        assert sum(collisions) / (bands * num_pairs) == pytest.approx(
            collision_prob, abs=0.005, rel=0.06
        )
        assert collisions.count(0) / num_pairs == pytest.approx(
            (1 - collision_prob) ** bands, 0.05, 0.01
        )


def test_repeated_shingles_count_once(spark):
    rng = random.Random(3)
    line = generate_random_text(rng, 40)
    pairs = [
        (line * repeats, apply_random_edits(rng, line, n))
        for repeats in (1, 3)
        for n in range(12)
    ]
    pairs += [("ha " * 90, "ho " * 90), ("ha " * 90, "ha " * 5)]
    expected = [
        pair for pair in pairs if make_similarity_predicate(80)(*map(shingles, pair))
    ]
    pairs_df = make_df(spark, "one_line string, other_line string", pairs)
    assert bag(filter_similar_pairs(pairs_df, LineSimilarity())) == bag(expected)
    lines_df = make_df(spark, "node long, line string", [(1, line * 2), (2, line * 3)])
    doubled_sketch, tripled_sketch = (
        row.sketch for row in build_line_sketches(lines_df, LineSimilarity()).collect()
    )
    assert doubled_sketch == tripled_sketch
    assert doubled_sketch.size == len(shingles(line * 2))
