"""Connected components against union-find on a long path plus a random graph."""

import random

from tablelearn.operators.graph import connected_components


def test_components_match_union_find(spark):
    rng = random.Random(1)
    n = 400
    edges = [(i, i + 1) for i in range(150)]  # a long chain: many rounds without pointer jumping
    edges += [(rng.randint(200, n - 1), rng.randint(200, n - 1)) for _ in range(300)]
    edges += [(5, 5), (n - 1, 250), (250, n - 1)]  # a self-loop and a repeated edge
    parent = list(range(n))

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n):
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(g) for g in groups.values() for v in g}
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
    got = connected_components(vertices, spark.createDataFrame(edges, "src long, dst long"))
    assert {r.id: r.component for r in got.collect()} == expected
