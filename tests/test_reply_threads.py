"""Comment threads on hand-built rows, against their depths worked out by hand."""

from __future__ import annotations

from feedhouse import jobs
from feedhouse.plans.reports import reply_thread_depth
from feedhouse.sources.tables import read_table


def comment(i, cid, parent, link, file="thread_comments_2021_10_10-01_00_00_AM.csv"):
    return (file, str(i), cid, link, parent)


def threads(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, _c0 string, id string, link_id string, parent_id string")
    return {r.link_id: tuple(r)[1:] for r in reply_thread_depth(df).collect()}


def test_threads(spark):
    # Made-up comments: a long exchange, an answer to a comment that never
    # landed, a loop, comments without id or parent, and a later version.
    chain = [comment(i, f"c{i}", f"t1_c{i - 1}" if i else "t3_s1", "t3_s1") for i in range(300)]
    rows = [
        *chain,
        chain[5],
        comment(400, "m", "t1_gone", "t3_s2"),
        comment(401, None, "t1_m", "t3_s2"),
        comment(402, "x", "t1_y", "t3_s3"),
        comment(403, "y", "t1_x", "t3_s3"),
        comment(404, None, None, None),
        comment(0, "v", "t3_s4", "t3_s4"),
        comment(1, "v", "t1_c9", "t3_s4", "thread_comments_2021_10_10-02_00_00_PM.csv"),
    ]
    assert threads(spark, rows) == {
        "t3_s1": (300, 1, 0, 300),
        "t3_s2": (2, 0, 1, 3),
        "t3_s3": (2, 0, 0, None),
        None: (1, 0, 0, 1),
        "t3_s4": (1, 0, 0, 11),
    }


def test_no_comments(spark, odd):
    assert reply_thread_depth(read_table(spark, odd, "comment_rows").where("false")).count() == 0


def test_every_comment_is_in_a_thread(spark, odd):
    rows = read_table(spark, odd, "comment_rows").dropDuplicates(["file_name", "_c0"])
    ids = rows.where("id is not null").select("id").distinct().count()
    found = sum(r.comments for r in jobs.reply_thread_depth(spark, odd).collect())
    assert found == ids + rows.where("id is null").count()
