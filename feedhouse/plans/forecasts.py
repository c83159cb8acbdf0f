"""Forecasts from landed posts."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def community_activity_forecast(posts: DataFrame, cutoff: date, days: int = 7, look_back: int = 28) -> DataFrame:
    """Posts expected of each community on each of the ``days`` from ``cutoff`` (UTC),
    beside those that came.

    The forecast is the community's daily average over the ``look_back`` days before the
    cutoff, or over the days since files began to land, if those are fewer. It rests on
    files stamped before the cutoff alone; communities without a post in these have no row.
    All counts come from one aggregate per community, so a busy one is added up where
    its rows are read.
    """
    posts = posts.where(F.col("created_ts").isNotNull() & F.col("subreddit_id").isNotNull())
    known = F.coalesce(F.col("stamp") < F.lit(datetime.combine(cutoff, time(), timezone.utc)), F.lit(False))
    first = posts.where(known).agg(F.unix_seconds(F.min("stamp"))).first()[0]
    landed_for = (cutoff - datetime.fromtimestamp(first, timezone.utc).date()).days if first is not None else 1
    span = min(look_back, landed_for)
    recent = (F.col("created_date") >= F.lit(cutoff - timedelta(span))) & (F.col("created_date") < F.lit(cutoff))
    came = F.array(*(F.count_if(F.col("created_date") == F.lit(cutoff + timedelta(i))) for i in range(days)))
    counted = posts.groupBy("subreddit_id").agg(
        F.count_if(known).alias("known"), (F.count_if(known & recent) / span).alias("forecast"), came.alias("came")
    )
    ahead = counted.where(F.col("known") > 0).select("subreddit_id", "forecast", F.posexplode("came").alias("ahead", "actual"))
    return ahead.select("subreddit_id", F.date_add(F.lit(cutoff), F.col("ahead")).alias("day"), "forecast", "actual")
