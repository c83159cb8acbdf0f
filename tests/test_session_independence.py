"""Jobs give the same rows whatever the session's ANSI mode and time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse import jobs

JOBS = [
    "posts_by_community_day",
    "late_post_rows",
    "author_sessions",
    "increment_file_catalog",
    "community_subscriber_series",
    "hourly_activity_profile",
    "user_history_scd2",
]


def instants(df):
    # timestamps as epoch seconds: collected datetimes are shown in the session zone
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_in_any_session(spark, odd, name):
    base = instants(getattr(jobs, name)(spark, odd))
    old = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = instants(getattr(jobs, name)(spark, odd))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])
    assert other == base
