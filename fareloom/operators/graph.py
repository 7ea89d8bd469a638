"""Iterative graph algorithms. Checkpointing limits the cost of executor loss to one iteration."""

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.operators.joins import skew_join
from fareloom.operators.numbering import add_row_numbers
from fareloom.scratch import checkpointed

_SALTED_KEY = ("id", "lane")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected two-column edge list to its component's minimum ``root``.

    Roots themselves are omitted. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
    a chain of n nodes takes about log(n) iterations. Each step is a partial aggregation and a
    join, so the neighbours of a high-degree node are never collected in one task.
    """
    edges = checkpointed(
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*exprs("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        skew_join(edges, _find_min_neighbours(edges).toDF("low", "least"), ["low"])
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        skew_join(edges, _find_min_neighbours(edges), ["high"])
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only larger neighbours or exactly one neighbour."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, points_down)")
        .groupBy("node")
        .agg(*exprs("count(*) > 1 AND bool_or(points_down) AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def weighted_pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_lane: int = 100_000,
) -> DataFrame:
    """Compute PageRank over distinct ``source``, ``target`` pairs with a positive ``weight``.

    Returns each ``node`` with its weighted degrees (``outflow``, ``inflow``) and its ``score``.
    The scores of dangling nodes are redistributed across all nodes, so scores always sum to 1.
    """
    edges = checkpointed(edges)
    nodes = _index_nodes(edges, edges_per_lane)
    node_cnt = max(nodes.count(), 1)

    # Partition and sort the links once so that iterations shuffle only the scores.
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(1 + edges.count() // edges_per_lane, max_partitions)
    links = (
        _normalize_edges(edges, nodes)
        .repartition(num_partitions, *_SALTED_KEY)
        .sortWithinPartitions(*_SALTED_KEY)
    )

    # A node's score is the shared base score plus the damped sum of its incoming contributions.
    base_score = 1 / node_cnt
    contribs = nodes.selectExpr("id", "lanes", "0D AS received").limit(0)
    links.persist()
    try:
        for _ in range(iterations):
            contribs = checkpointed(
                _propagate_scores(links, contribs, base_score, damping)
            )
            base_score = (
                1 - contribs.selectExpr("nvl(sum(received), 0)").first()[0]
            ) / node_cnt
    finally:
        links.unpersist()
    return nodes.join(contribs.drop("lanes"), "id", "left").selectExpr(
        "node", "outflow", "inflow", f"{base_score}D + nvl(received, 0) AS score"
    )


def _index_nodes(edges: DataFrame, edges_per_lane: int) -> DataFrame:
    """Assign each node a compact ``id`` and a number of salt buckets (``lanes``) for its edges.

    Salting spreads a hub's outgoing edges across tasks; its score is replicated to each bucket.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
    )
    nodes = endpoints.groupBy("node").agg(
        *exprs(
            "sum(sent) AS outflow",
            "sum(got) AS inflow",
            f"ceil(count_if(sent > 0) / {edges_per_lane}) AS lanes",
        )
    )
    return add_row_numbers(nodes, ["node"], "id")


def _normalize_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map edges to node ids, adding a salt (``lane``) and a ``share`` of the source's outflow."""
    sources = nodes.selectExpr("node AS source", "id", "outflow", "lanes")
    targets = nodes.selectExpr("node AS target", "id AS next_id", "lanes AS next_lanes")
    return skew_join(
        skew_join(edges, sources, ["source"]), targets, ["target"]
    ).selectExpr(
        "id",
        "pmod(next_id, lanes) AS lane",
        "next_id",
        "next_lanes",
        "weight / outflow AS share",
    )


def _propagate_scores(
    links: DataFrame, contribs: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Run one PageRank iteration and return each node's damped sum of incoming contributions."""
    salted_contribs = contribs.filter("lanes > 0").selectExpr(
        "id", "explode(sequence(0, lanes - 1)) AS lane", "received"
    )
    return (
        links.join(salted_contribs, list(_SALTED_KEY), "left")
        .groupBy(*exprs("next_id AS id", "next_lanes AS lanes"))
        .agg(
            *exprs(
                f"{damping}D * sum(share * ({base_score}D + nvl(received, 0))) AS received"
            )
        )
    )
