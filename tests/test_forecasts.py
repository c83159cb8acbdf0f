"""Forecasts look at known files alone and beat repeating last week."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.operators.staging import stage_posts
from feedhouse.plans.forecasts import community_activity_forecast
from feedhouse.sources.tables import read_table
from tests.conftest import data_dir

CUTOFF = date(2021, 10, 24)


def test_forecast_beats_last_week(spark):
    root = os.path.join(data_dir(), "sf0.01")
    posts = stage_posts(read_table(spark, root, "post_rows")).where("created_ts is not null and subreddit_id is not null")
    rows = posts.select("subreddit_id", "created_date", (F.col("stamp") < F.lit("2021-10-24 00:00:00").cast("timestamp")).alias("known")).collect()
    came = Counter((r.subreddit_id, r.created_date) for r in rows)
    known = Counter((r.subreddit_id, r.created_date) for r in rows if r.known)
    found = jobs.community_activity_forecast(spark, root).collect()
    week = [CUTOFF + timedelta(i) for i in range(7)]
    assert sorted((r.subreddit_id, r.day) for r in found) == sorted((c, d) for c in {c for c, _ in known} for d in week)
    assert all(r.actual == came[r.subreddit_id, r.day] and r.forecast >= 0 for r in found)
    assert sum(r.actual for r in found) >= 1000
    missed = sum((r.forecast - r.actual) ** 2 for r in found)
    repeated = sum((known[r.subreddit_id, r.day - timedelta(7)] - r.actual) ** 2 for r in found)
    assert missed <= repeated * 2 / 3


def test_later_files_change_no_forecast(spark, odd):
    posts = stage_posts(read_table(spark, odd, "post_rows"))

    def forecasts(df):
        return {(r.subreddit_id, r.day): r.forecast for r in community_activity_forecast(df, CUTOFF).collect()}

    early = forecasts(posts.where(F.col("stamp") < F.lit("2021-10-24 00:00:00").cast("timestamp")))
    assert early and early == forecasts(posts)
    assert forecasts(posts.where("false")) == {}
