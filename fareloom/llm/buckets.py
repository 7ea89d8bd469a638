"""Find connected components of similar sets without enumerating all pairs in each bucket.

The result is identical to verifying every pair in every candidate bucket:

1. Verify each member against its bucket's leader only. This merges a group of near-duplicates
   of any size in linear time.
2. Only pairs still in different components can change the result. Join them in tiles of bounded
   size, where a parity sketch prunes most before they are materialised, then verify the rest.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.columns import exprs
from fareloom.llm import parity
from fareloom.llm.frames import stored
from fareloom.llm.union_find import find, union
from fareloom.operators.joins import skew_join

Transform = Callable[[DataFrame], DataFrame]


def find_components(
    members: DataFrame,
    verify: Transform,
    sketch: Transform,
    percent: int,
    tile_size: int = 128,
) -> DataFrame:
    """Build a union-find forest of nodes that share a bucket and are at least ``percent`` similar.

    ``members`` has distinct (``bucket``, ``node``) pairs and a ``weight``; the highest-weight node
    is the bucket's leader. ``verify`` keeps the (``one``, ``other``) pairs that meet the threshold.
    ``sketch`` returns a materialised table with the parity ``sketch`` of at least the given nodes.
    """
    leaders = members.groupBy("bucket").agg(
        *exprs(f"{_max_weight_node('node', 'weight')} AS leader")
    )
    non_leaders = stored(
        skew_join(
            members.drop("weight"), leaders, ["bucket"], "inner", where="node != leader"
        )
    )
    forest = union(
        verify(non_leaders.selectExpr("node AS one", "leader AS other").distinct())
    )

    unresolved_members = stored(
        _filter_multi_component_buckets(
            find(non_leaders.drop("leader"), forest, "node", "root")
        )
    )
    if unresolved_members.isEmpty():
        return forest
    with_sketches = skew_join(
        unresolved_members,
        sketch(unresolved_members.select("node").distinct()),
        ["node"],
    )
    return union(
        verify(_find_cross_component_pairs(with_sketches, percent, tile_size)), forest
    )


def find_candidate_pairs(
    members: DataFrame, sketches: DataFrame, percent: int, tile_size: int = 128
) -> DataFrame:
    """Return same-bucket pairs that pass the sketch filter, for callers that need the edges."""
    bucket_sizes = members.groupBy("bucket").agg(
        *exprs("count(*) AS member_cnt", "count(*) AS stray_cnt")
    )
    singleton_components = members.selectExpr(
        "bucket", "node", "node AS root", "NULL AS main"
    )
    candidates = skew_join(
        singleton_components, bucket_sizes.filter("member_cnt > 1"), ["bucket"], "inner"
    )
    return _find_cross_component_pairs(
        skew_join(candidates, sketches, ["node"]), percent, tile_size
    )


def _max_weight_node(node: str, weight: str) -> str:
    """Build a SQL aggregate for the highest-weight node, adding a hash fraction to break ties."""
    return f"max_by({node}, {weight} + xxhash64({node}) / {2.0**65})"


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that have nodes outside their largest (``main``) component."""
    multi_component_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            *exprs(
                f"{_max_weight_node('root', 'count')} AS main",
                "sum(count) AS member_cnt",
                "sum(count) - max(count) AS stray_cnt",
            )
        )
        .filter("stray_cnt > 0")
    )
    return skew_join(members, multi_component_buckets, ["bucket"], "inner")


def _find_cross_component_pairs(
    members: DataFrame, percent: int, tile_size: int
) -> DataFrame:
    """Return distinct same-bucket pairs from different components that pass the sketch filter."""
    num_tile_rows = f"ceil(stray_cnt / {tile_size})"
    num_tile_cols = f"ceil(member_cnt / {tile_size})"
    non_main_members = members.filter("NOT root <=> main").selectExpr(
        "bucket",
        f"pmod(xxhash64(node), {num_tile_rows}) AS tile_row",
        f"explode(sequence(0, {num_tile_cols} - 1)) AS tile_column",
        "node AS one",
        "root AS own_root",
        "sketch AS own_sketch",
    )
    all_members = members.selectExpr(
        "bucket",
        f"explode(sequence(0, {num_tile_rows} - 1)) AS tile_row",
        f"pmod(xxhash64(node), {num_tile_cols}) AS tile_column",
        "node AS other",
        "root",
        "root <=> main AS in_main",
        "sketch",
    )
    return (
        non_main_members.join(all_members, ["bucket", "tile_row", "tile_column"])
        .filter("in_main OR own_root < root")
        .filter(parity.may_reach_threshold("own_sketch", "sketch", percent))
        .select(
            F.greatest("one", "other").alias("one"),
            F.least("one", "other").alias("other"),
        )
        .distinct()
    )


def join_pair_attributes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``nodes`` to both sides of each pair, prefixed ``one_`` and ``other_``.

    Leaders are joined last to avoid shuffling a leader's value once per member paired with it.
    """
    for side in ("one", "other"):
        attributes = nodes.selectExpr(f"node AS {side}", f"{column} AS {side}_{column}")
        pairs = skew_join(pairs, attributes, [side], "inner")
    return pairs
