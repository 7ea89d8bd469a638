import random
from collections import Counter
from itertools import pairwise

import pytest

from fareloom.operators.graph import connected_components, weighted_pagerank
from fareloom.plans.demand.queries import address_flow_rank
from tests.support import bag, make_df, fetch_sql_rows


def reference_flow_rank(weights, iterations):
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        n: sum(w for (source, _), w in weights.items() if source == n) for n in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {n: 0.15 / len(nodes) + 0.85 * contributions[n] for n in nodes}
    return scores


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(1000), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:399]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
    ]
    edges += [(nodes[399], nodes[399]), (chain[0], None)]
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert bag(connected_components(make_df(spark, "a INT, b INT", edges))) == bag(
        expected
    )


def test_pagerank_handles_dangling_nodes_source_nodes_and_salted_hubs(spark):
    weights = {("hub", f"n{n}"): n + 1 for n in range(10)}
    weights |= {
        ("n1", "hub"): 3,
        ("n2", "n2"): 1,
        ("n2", "n3"): 4,
        ("spring", "hub"): 2,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = make_df(spark, "source STRING, target STRING, weight BIGINT", rows)
    ranked = weighted_pagerank(edges, iterations=3, edges_per_lane=3).collect()
    assert {row.node: row.score for row in ranked} == pytest.approx(
        reference_flow_rank(weights, 3)
    )


def test_address_scores_match_twenty_pagerank_iterations(spark, odd_folder):
    routes = [
        (row["point_from"], row["point_to"])
        for row in fetch_sql_rows(odd_folder, "trimmed_orders")
    ]
    routes = [route for route in routes if all(route)]
    ranked = address_flow_rank(spark, odd_folder).collect()
    scores = {row.address: row.score for row in ranked}
    assert scores == pytest.approx(reference_flow_rank(Counter(routes), 20), rel=1e-12)
    pickups, dropoffs = map(Counter, zip(*routes))
    assert all(
        row[1:3] == (pickups[row.address], dropoffs[row.address]) for row in ranked
    )
