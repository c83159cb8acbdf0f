"""Threads in reading order, against a plain Python walk down each tree."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.operators.linked_lists import sums_from_start
from feedhouse.plans.threads import comment_thread_view, latest_comments
from feedhouse.sources.tables import read_table

LANDED = "file_name string, _c0 string, id string, link_id string, parent_id string, author string, score string, created_utc string"


def last_if_null(value):
    return (value is None, 0 if value is None else value)


def walk(comments):
    """(position, depth, answers) by (file_name, row_index), for comments that a walk from the top reaches."""
    by_id = {(c.link_id, c.id): c for c in comments if c.id is not None}
    below = defaultdict(list)
    for c in comments:
        up = by_id.get((c.link_id, c.parent_id[3:])) if (c.parent_id or "").startswith("t1_") else None
        below[(up.file_name, up.row_index) if up else c.link_id].append(c)
    for answers in below.values():
        answers.sort(key=lambda c: (last_if_null(None if c.score is None else -c.score), last_if_null(c.created_ts), c.file_name, c.row_index))
    found = {}
    for link in {c.link_id for c in comments}:
        todo, position, path = [(c, 1) for c in reversed(below[link])], 0, []
        while todo:
            c, depth = todo.pop()
            position += 1
            key = (c.file_name, c.row_index)
            del path[depth - 1 :]
            for above in path:
                found[above][2] += 1
            path.append(key)
            found[key] = [position, depth, 0]
            todo += [(a, depth + 1) for a in reversed(below[key])]
    return found


def check(landed, view):
    comments = latest_comments(landed).collect()
    want = walk(comments)
    rows = view.collect()
    assert len(rows) == len(comments)
    for r in rows:
        assert [r.position, r.depth, r.answers] == want.get((r.file_name, r.row_index), [None] * 3)
    return rows


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_landed_threads(spark, tables, request):
    root = request.getfixturevalue(tables)
    check(read_table(spark, root, "comment_rows"), jobs.comment_thread_view(spark, root))


def test_loops_ties_and_long_exchanges(spark):
    # Made-up comments: a long exchange, a loop with an answer below it, a comment that
    # answers itself, one that answers another thread, and ties without ids or scores.
    file = "thread_comments_2021_10_10-01_00_00_AM.csv"
    chain = [(f"c{i}", "t3_a", f"t1_c{i - 1}" if i else "t3_a", "5") for i in range(150)]
    others = [
        ("x", "t3_a", "t1_y", "1"), ("y", "t3_a", "t1_x", "1"), ("z", "t3_a", "t1_y", "9"), ("s", None, "t1_s", "2"),
        ("o", "t3_b", "t1_c3", "4"), (None, None, None, None), (None, None, None, None), (None, "t3_a", "t1_c7", "7"), ("n", "t3_a", "t1_c7", None),
    ]
    rows = [(file, str(i), cid, link, parent, "someone", score, "1633820000") for i, (cid, link, parent, score) in enumerate(chain + others)]
    landed = spark.createDataFrame(rows, LANDED)
    found = check(landed, comment_thread_view(landed))
    assert {r.id for r in found if r.position is None} == {"x", "y", "z", "s"}
    assert max(r.depth for r in found if r.depth) == 150
    assert comment_thread_view(landed.where("false")).count() == 0


def test_sums_along_lists(spark):
    lists = spark.range(1000).select(F.col("id").alias("item"), F.when(F.col("id") % 100 > 0, F.col("id") - 1).alias("before"), F.lit(1).alias("n"))
    circle = spark.createDataFrame([(2000, 2001, 1), (2001, 2000, 1)], "item long, before long, n int")
    assert {r.item: r.n for r in sums_from_start(lists.unionByName(circle), ["n"]).collect()} == {i: i % 100 + 1 for i in range(1000)}
