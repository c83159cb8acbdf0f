"""Fetched pages through the whole warehouse."""

from __future__ import annotations

import datetime as dt
import json

from feedhouse import jobs
from feedhouse.plans.pages import community_activity, load_pages
from feedhouse.schemas import COMMUNITY_DIM_SCHEMA, POST_FACT_SCHEMA, USER_DIM_SCHEMA


def page(*records):
    return json.dumps({"data": {"children": [{"data": r} for r in records]}})


def test_pages_become_facts_and_dimension_rows(spark, odd):
    """Made-up pages, two of them fetched in one second, and a bad one."""
    post = {"subreddit_id": "t5_c", "created_utc": 1633046400.0, "score": 3, "title": "t", "url": "u"}
    comment = {"subreddit_id": "t5_c", "created_utc": 1633046401, "score": None, "parent_id": "t3_x", "author": "[deleted]"}
    at = dt.datetime(2021, 10, 2, 1, 2, 3, tzinfo=dt.timezone.utc)
    rows = [
        (1, "submission", "new", at, 200, page({**post, "author": "ann"}, {**post, "author": "bo"})),
        (2, "submission", "new", at, 200, page({**post, "author": "ann"}, {**post, "author": "bo"})),
        (3, "comment", "comments", at, 200, page(comment)),
        (4, "user", "new", at, 200, page({"id": "a", "display_name": "u_annie"})),
        (5, "user", "new", at, 200, page({"id": "a", "display_name": "u_ann"})),
        (6, "community", "new", at, 200, page({"id": "c", "name": "t5_c", "display_name": "Cats", "subscribers": 9})),
        (7, "community", "new", at, 503, "<html>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, entity string, feed string, fetched_at timestamp, status int, body string")
    wh = jobs.new_warehouse(spark, odd, "test_pages", tables=())
    for table, schema in (("user_dim", USER_DIM_SCHEMA), ("community_dim", COMMUNITY_DIM_SCHEMA), ("post_fact", POST_FACT_SCHEMA)):
        wh.create_if_absent(table, schema)
    facts = load_pages(wh, pages, f"{wh.root}/landed")
    assert sorted(r.seq_id for r in facts.collect()) == [1, 2, 3, 4, 5]
    got = [tuple(r) for r in community_activity(facts, wh.table("user_dim"), wh.table("community_dim")).collect()]
    assert got == [("t5_c", dt.date(2021, 10, 1), "Cats", 9, 4, 1, 12, 2, 1)]
    assert wh.count("author") == 2 and spark.read.parquet(f"{wh.root}/landed/quarantine").count() == 1
