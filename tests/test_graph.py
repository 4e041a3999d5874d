import random
from itertools import pairwise

from pyspark.sql import functions as F

from groundtime.operators.graph import connected_components, propagate_min_labels
from tests.support import make_df, values


def test_connected_components_on_long_chains_star_and_random_graph(spark):
    rng = random.Random(0)
    pairs = [*pairwise(range(100)), *pairwise(rng.sample(range(100, 200), 100))]
    pairs += [(leaf, 299) for leaf in range(200, 299)] + [
        rng.sample(range(300, 400), 2) for _ in range(70)
    ]

    min_labels = {node: node for pair in pairs for node in pair}
    for _ in min_labels:
        for a, b in pairs:
            min_labels[a] = min_labels[b] = min(min_labels[a], min_labels[b])

    edges_df = make_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node int, target int"
    )
    assert values(connected_components(edges_df)) == sorted(
        (node, label) for node, label in min_labels.items() if node != label
    )


def test_label_propagation_prefers_lower_cost_over_fewer_hops(spark):
    weighted_edges = [(node, node + 1, 1) for node in range(8)] + [
        (0, 8, 20),
        (8, 0, 1),
        (8, 9, 5),
        (50, 0, 1),
    ]
    edges_df = make_df(spark, weighted_edges, "from_node int, to_node int, cost int")
    costs_df = propagate_min_labels(
        make_df(spark, [(0, 0)], "node int, label int"),
        edges_df,
        F.expr("label + cost"),
    )
    assert values(costs_df) == [*((node, node) for node in range(9)), (9, 13)]
