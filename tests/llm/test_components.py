import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import buckets, parity
from fareloom.llm.hashing import hash_ngrams, sliding_argmin
from fareloom.llm.union_find import union
from tests.llm.support import brute_force_component_ids
from tests.support import make_df

EDGES_SCHEMA = "one long, other long"


def test_union_uses_min_node_as_root_across_edge_batches(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 40)
    edges = [*zip(chain, chain[1:]), (7, 7)]
    edges += [(rng.randrange(60, 99), 60 + n) for n in range(25)]
    rng.shuffle(edges)
    forest_df = union(
        make_df(spark, EDGES_SCHEMA, edges[30:]),
        union(make_df(spark, EDGES_SCHEMA, edges[:30])),
    )

    expected_roots = brute_force_component_ids(
        range(100), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert sorted(forest_df.collect()) == [
        (n, root) for n, root in enumerate(expected_roots) if root != n
    ]


def test_large_bucket_scales_linearly_and_links_nodes_unmatched_by_leader(spark):
    """Nodes 0 to 1999 are all similar. The rest form similar pairs that don't match the leader."""
    members_df = spark.range(2400).selectExpr(
        "0L AS bucket", "id AS node", "-id AS weight"
    )
    cluster_expr = "IF({0} < 2000, 0, {0} DIV 2)".format
    candidate_counts = []

    def verify_pairs(pairs_df):
        candidate_counts.append(pairs_df.count())
        return pairs_df.filter(f"{cluster_expr('one')} = {cluster_expr('other')}")

    def build_sketches(nodes_df):
        tokens = np.random.default_rng(0).integers(2**63, size=(1200, 40))
        rows = [
            (n, [40, *parity.fold_hashes(tokens[n // 2 * (n >= 2000)])[0]])
            for n in range(2400)
        ]
        sketches_df = make_df(spark, "node long, numbers array<long>", rows).join(
            nodes_df, "node"
        )
        return sketches_df.selectExpr(
            "node", f"{parity.as_sketch('numbers')} AS sketch"
        )

    forest_df = buckets.find_components(
        members_df, verify_pairs, build_sketches, percent=80
    )
    assert dict(forest_df.collect()) == {
        **dict.fromkeys(range(1, 2000), 0),
        **{n + 1: n for n in range(2000, 2400, 2)},
    }
    assert candidate_counts == [2399, 200]


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 2), min_size=12, max_size=60),
    st.integers(1, 6),
    st.integers(1, 7),
)
def test_ngram_hashes_and_sliding_argmin_depend_only_on_content(
    values, ngram_size, window_size
):
    hashes = hash_ngrams(np.array(values), ngram_size)
    ngrams = [
        tuple(values[n : n + ngram_size]) for n in range(len(values) - ngram_size + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes.tolist(), strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )
    expected = [
        n + np.argmin(hashes[n : n + window_size] >> 32)
        for n in range(len(ngrams) - window_size + 1)
    ]
    assert sliding_argmin(hashes, window_size).tolist() == expected
