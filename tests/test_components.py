"""Connected components against a union-find on random graphs."""

import random

from meterflow.functions.components import connected_components


def smallest_members(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    graphs = [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(500, i) for i in range(60)],
              [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]]
    links = [(a + 1000 * k, b + 1000 * k) for k, graph in enumerate(graphs) for a, b in graph]
    for some in ([], [(1, 1)], links):
        got = connected_components(spark.createDataFrame(some, "a long, b long")).collect()
        assert len(got) == len({r.node for r in got}) and {r.node: r.component for r in got} == smallest_members(some)
