"""Approximate reports hold their stated error bounds against exact answers,
and the stratified sample has exact per-community sizes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from feedhouse import jobs
from feedhouse.operators.graph import similar_pairs_estimate


@pytest.fixture(scope="module")
def posts(spark, odd):
    return [r.asDict() for r in jobs.stage_posts_job(spark, odd).collect()]


def real(a):
    return a is not None and a != "[deleted]"


def test_distinct_authors_within_five_percent(spark, odd, posts):
    exact = defaultdict(set)
    n = Counter()
    for p in posts:
        if p["created_date"] is not None:
            n[p["created_date"]] += 1
            if real(p["author"]):
                exact[p["created_date"]].add(p["author"])
    got = {r.created_date: r for r in jobs.approx_distinct_authors_daily(spark, odd).collect()}
    assert set(got) == set(n)
    for day, r in got.items():
        assert r.posts == n[day]
        true = len(exact[day])
        assert abs(r.authors_estimate - true) <= 0.05 * true + 1e-9


def test_score_quantiles_within_rank_bound(spark, odd, posts):
    scores = defaultdict(list)
    for p in posts:
        if p["subreddit_id"] is not None and p["score"] is not None:
            scores[p["subreddit_id"]].append(p["score"])
    got = {r.subreddit_id: r for r in jobs.approx_score_quantiles(spark, odd).collect()}
    assert set(got) == set(scores)
    for c, vals in scores.items():
        vals.sort()
        n = len(vals)
        assert got[c].posts == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[c], name)
            target = math.ceil(p * n)
            assert v in vals
            first, last = vals.index(v) + 1, n - vals[::-1].index(v)
            if n < 100:
                assert vals[target - 1] == v
            else:
                assert first - 0.01 * n <= target <= last + 0.01 * n


def test_top_authors_thresholds(spark, odd, posts):
    n = len(posts)
    counts = Counter(p["author"] for p in posts if real(p["author"]))
    got = {r.author: r for r in jobs.approx_top_authors(spark, odd).collect()}
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.005 * n:
            assert a not in got
    for a, r in got.items():
        assert abs(r.posts_estimate - counts[a]) <= 0.001 * n
        assert abs(r.share - r.posts_estimate / n) < 1e-12


def exact_jaccard(posts, min_authors=5):
    sets = defaultdict(set)
    for p in posts:
        if p["subreddit_id"] is not None and real(p["author"]):
            sets[p["subreddit_id"]].add(p["author"])
    sets = {k: v for k, v in sets.items() if len(v) >= min_authors}
    keys = sorted(sets)
    out = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


def test_similar_communities_guarantees(spark, odd, posts):
    exact = exact_jaccard(posts)
    got = {(r.community_a, r.community_b): r.jaccard_estimate for r in jobs.similar_communities_estimate(spark, odd).collect()}
    for pair, j in exact.items():
        if j >= 0.6:
            assert pair in got
    for pair, est in got.items():
        j = exact.get(pair, 0.0)
        assert j >= 0.4
        assert abs(est - j) <= 0.1


def test_similar_pairs_on_planted_sets(spark):
    # Made-up author sets: x and y share 9 of 10 authors, z is unrelated.
    rows = [("x", f"a{i}") for i in range(10)] + [("y", f"a{i}") for i in range(1, 11)] + [("z", f"b{i}") for i in range(10)]
    df = spark.createDataFrame(rows, "subreddit_id string, author string")
    got = {(r.community_a, r.community_b): r.jaccard_estimate for r in similar_pairs_estimate(df).collect()}
    assert set(got) == {("x", "y")}
    assert abs(got[("x", "y")] - 9 / 11) <= 0.1


def test_stratified_sample_sizes_and_membership(spark, odd, posts):
    by_comm = Counter(p["subreddit_id"] for p in posts if p["subreddit_id"] is not None)
    staged = {(p["file_name"], p["row_index"]): p for p in posts}
    got = jobs.stratified_post_sample(spark, odd).collect()
    keys = [(r.file_name, r.row_index) for r in got]
    assert len(keys) == len(set(keys))
    sizes = Counter(r.subreddit_id for r in got)
    assert sizes == Counter({c: max(1, math.ceil(0.01 * n)) for c, n in by_comm.items()})
    for r in got:
        p = staged[(r.file_name, r.row_index)]
        for col in ("subreddit_id", "kind", "author", "post_text", "score", "created_ts"):
            assert r[col] == p[col]


def test_similar_pairs_near_the_thresholds(spark):
    # Made-up author sets: 400 pairs of communities of 8 authors each that
    # share 6 (Jaccard 0.6) and 400 that share 4 (Jaccard 1/3).
    rows, want = [], {}
    for i in range(800):
        shared = 6 if i < 400 else 4
        rows += [(f"a{i}", f"p{i}_{j}") for j in range(8)] + [(f"b{i}", f"p{i}_{j}") for j in range(8 - shared, 16 - shared)]
        if shared == 6:
            want[f"a{i}", f"b{i}"] = 0.6
    df = spark.createDataFrame(rows, "subreddit_id string, author string")
    assert {(r.community_a, r.community_b): r.jaccard_estimate for r in similar_pairs_estimate(df).collect()} == want
