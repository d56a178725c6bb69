"""Connected components against a plain loop over the edges."""

from __future__ import annotations

import random

from tallyspark.operators.components import connected_components


def _roots(edges):
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in edges if a != b for n in (a, b)}
    return sorted((n, root[n]) for n in linked)


def test_chains_stars_and_random_links(spark):
    rng = random.Random(2)
    chain = list(range(60))
    rng.shuffle(chain)
    edges = (list(zip(chain, chain[1:])) + [(230, i) for i in range(200, 260)]
             + [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(30)] + [(300, 300)])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == _roots(edges)


def test_text_nodes_and_no_edges(spark):
    edges = [("b", "a"), ("c", "b"), ("é", "z")]
    table = spark.createDataFrame([*edges, ("q", None)], "a string, b string")
    assert sorted(map(tuple, connected_components(table).collect())) == _roots(edges)
    assert connected_components(table.limit(0)).count() == 0
