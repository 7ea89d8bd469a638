"""Distributed union-find on a table of parent pointers, using hooking and pointer jumping.

A *forest* has columns ``node`` and ``root``, the smallest node in its set. Roots have no row.
Every step is a partial aggregate or a join whose hot keys Spark can split, so no set is collected
in a single task. Every step is also materialised, so losing an executor only recomputes that step.
"""

from pyspark.sql import DataFrame

from fareloom.functions.columns import exprs
from fareloom.llm.frames import stored
from fareloom.operators.joins import skew_join


def find(df: DataFrame, forest: DataFrame, node_col: str, output_col: str) -> DataFrame:
    """Set ``output_col`` to the root of the node in ``node_col``."""
    pointers = forest.selectExpr(f"node AS {node_col}", "root AS _root")
    joined = skew_join(df, pointers, [node_col])
    return joined.withColumn(output_col, *exprs(f"nvl(_root, {node_col})")).drop(
        "_root"
    )


def union(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the sets containing each edge's ``one`` and ``other``, and return the updated forest.

    Each iteration hooks every root to its smallest adjacent root. A set is merged at least every
    second iteration, so the number of iterations is logarithmic in the component size.
    """
    if forest is None:
        edges = stored(_normalise_edges(edges))
        forest = edges.toDF("node", "root").limit(0)
    else:
        edges = _map_edges_to_roots(edges, forest)
    while not edges.isEmpty():
        parents = _compressed(
            edges.groupBy(*exprs("one AS node")).agg(*exprs("min(other) AS root"))
        )
        forest = stored(find(forest, parents, "root", "root").unionByName(parents))
        edges = _map_edges_to_roots(edges, parents)
    return forest


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("one != other").selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    )


def _map_edges_to_roots(edges: DataFrame, forest: DataFrame) -> DataFrame:
    root_edges = find(find(edges, forest, "one", "one"), forest, "other", "other")
    return stored(_normalise_edges(root_edges).distinct())


def _compressed(parents: DataFrame) -> DataFrame:
    """Compress paths by pointing each node at its grandparent until all point at roots."""
    while True:
        with_grandparents = stored(find(parents, parents, "root", "grandparent"))
        parents = with_grandparents.selectExpr("node", "grandparent AS root")
        if with_grandparents.filter("grandparent != root").isEmpty():
            return parents
