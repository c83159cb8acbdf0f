"""Bucketed ordered scans equal plain per-key windows, hot keys included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedhouse.operators.ordered import next_value, previous_value, running_total
from feedhouse.plans.reports import author_sessions


def data(spark, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 9)}"
        t = rnd.randint(0, 5000)
        rows.append((key, t, i, t // 500, rnd.randint(0, 1)))
    return spark.createDataFrame(rows, "k string, t long, i long, b long, f int")


def test_matches_plain_windows(spark):
    df = data(spark)
    w = Window.partitionBy("k").orderBy("t", "i")
    want = df.select(
        "i",
        F.lag("i").over(w).alias("prev"),
        F.lead("i").over(w).alias("nxt"),
        F.sum("f").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    got = previous_value(df, ["k"], ["t", "i"], "b", "i", "prev")
    got = next_value(got, ["k"], ["t", "i"], "b", "i", "nxt")
    got = running_total(got, ["k"], ["t", "i"], "b", "f", "run").select("i", "prev", "nxt", "run")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_global_running_total(spark):
    df = data(spark)
    got = running_total(df.withColumn("one", F.lit(1)), [], ["t", "i"], "b", "one", "n")
    ordered = sorted((r.t, r.i) for r in df.collect())
    want = {i: n + 1 for n, (_, i) in enumerate(ordered)}
    assert {r.i: r.n for r in got.collect()} == want


def posts(spark, rows):
    return spark.createDataFrame(
        [(a, s, None if t is None else dt.datetime.fromtimestamp(t, dt.timezone.utc)) for a, s, t in rows],
        "author string, subreddit_id string, created_ts timestamp",
    )


def test_sessions_gap_rules(spark):
    day = 86400
    rows = [
        ("ann", "c1", 1000), ("ann", "c2", 2800),  # exactly 1800 s: same session
        ("ann", "c1", 4601),  # 1801 s later: new session
        ("ann", "c3", 4601),  # equal time: same session
        ("ann", "c1", day - 100), ("ann", "c2", day + 500),  # across midnight: same session
        ("[deleted]", "c1", 10), (None, "c1", 10), ("bob", "c1", None),
    ]
    got = sorted((r.author, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.posts, r.communities)
                 for r in author_sessions(posts(spark, rows)).collect())
    assert got == [
        ("ann", 1000, 2800, 2, 2),
        ("ann", 4601, 4601, 2, 2),
        ("ann", day - 100, day + 500, 2, 2),
    ]
