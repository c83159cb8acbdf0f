"""Shared-author graph jobs against plain Python graph algorithms."""

from __future__ import annotations

import numpy as np

from feedhouse import jobs


def overlap_edges(spark, root):
    return [(r.community_a, r.community_b, r.shared) for r in jobs.community_author_overlap(spark, root).collect()]


def test_components_match_union_find(spark, odd):
    edges = overlap_edges(spark, odd)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.subreddit_id: (r.component, r.size) for r in jobs.community_components(spark, odd).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, odd):
    edges = overlap_edges(spark, odd)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, s in edges:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = s
    m = w / w.sum(axis=0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * m @ r
    got = {x.subreddit_id: x for x in jobs.community_rank(spark, odd).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(x.rank for x in got.values()) - 1) < 1e-6
    for n in nodes:
        assert abs(got[n].rank - r[idx[n]]) <= 1e-4 * r[idx[n]]
        assert got[n].degree == int((w[idx[n]] > 0).sum())


def test_empty_graph(spark):
    from feedhouse.operators.graph import connected_components, pagerank

    edges = spark.createDataFrame([], "a string, b string, w long")
    assert pagerank(edges).count() == 0
    assert connected_components(edges.select("a", "b")).count() == 0


def test_long_path_is_one_component(spark):
    import random

    from feedhouse.operators.graph import connected_components

    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    path = [(a, b) for a, b in zip(ids, ids[1:])]
    edges = spark.createDataFrame([*path, (5000, 5001), (7000, 7000), (None, 3)], "a long, b long")
    labels = {r.node: r.label for r in connected_components(edges, max_rounds=20).collect()}
    assert labels == {**{i: 0 for i in ids}, 5000: 5000, 5001: 5000, 7000: 7000}


def test_unfinished_graph_loops_raise(spark):
    import pytest

    from feedhouse.operators.graph import connected_components, pagerank

    edges = spark.createDataFrame([(i, i + 1, 1) for i in range(300)], "a long, b long, w long")
    with pytest.raises(RuntimeError):
        connected_components(edges.select("a", "b"), max_rounds=1)
    with pytest.raises(RuntimeError):
        pagerank(edges, tol=1e-12, max_rounds=10)


def test_pagerank_stops_when_ranks_are_near_enough(spark):
    import random

    from feedhouse.operators.graph import pagerank

    # A made-up random graph: after ten steps no rank is off by a thousandth, though the sum of all changes doesn't show it.
    draw, n, w = random.Random(5), 300, np.zeros((300, 300))
    for i in range(n):
        for j in (draw.randrange(n) for _ in range(6)):
            if i != j:
                w[i, j] = w[j, i] = 1 + (i * j) % 5
    edges = [(i, j, int(w[i, j])) for i in range(n) for j in range(i + 1, n) if w[i, j]]
    got = {r.subreddit_id: r.rank for r in pagerank(spark.createDataFrame(edges, "a long, b long, w long"), tol=1e-3, max_rounds=10).collect()}
    want = np.linalg.solve(np.eye(n) - 0.85 * w / w.sum(axis=0), np.full(n, 0.15 / n))
    assert all(abs(got[i] - want[i]) <= 1e-3 * want[i] for i in range(n))
