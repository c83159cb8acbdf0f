"""Batches of the post fact are replaced whole or not at all."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedhouse.plans.fact_batches import batched_fact, reload_day
from feedhouse.sources.tables import read_table
from feedhouse.sources.warehouse import StoredWarehouse


def test_failed_reload_keeps_the_old_batch(spark, tiny, scratch):
    wh, day = StoredWarehouse(spark, scratch), dt.date(2021, 10, 4)
    wh.replace("post_fact", read_table(spark, tiny, "post_fact"))
    posts = read_table(spark, tiny, "post_rows").where(F.col("file_name").contains("2021_10_0"))
    loaded = sorted((tuple(r) for r in reload_day(wh, posts, day).collect()), key=str)
    assert any(r[0] == day for r in loaded)
    with pytest.raises(Exception, match="lost"):
        reload_day(wh, posts.withColumn("author", F.when(F.length("author") > 0, F.raise_error(F.lit("lost")))), day)
    assert sorted((tuple(r) for r in batched_fact(wh).collect()), key=str) == loaded
    landed = {dt.datetime.strptime(r.d, "%Y_%m_%d").date() for r in posts.select(F.regexp_extract("file_name", r"2021_10_0\d", 0).alias("d")).distinct().collect()}
    later = max(landed - {day})
    assert reload_day(wh, posts, later).where(F.col("batch_day") == F.lit(later)).agg(F.min("seq_id")).first()[0] == max(r[-1] for r in loaded) + 1
    assert reload_day(wh, posts.where("false"), day).where(F.col("batch_day") == F.lit(day)).count() == 0
