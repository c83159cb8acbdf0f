"""Streaming jobs end where the batch jobs end, across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.operators.staging import stage_posts
from feedhouse.schemas import POST_FACT_SCHEMA, landing_schema
from feedhouse.sources.tables import read_table
from feedhouse.sources.warehouse import Warehouse
from feedhouse.streaming import streams


def arrivals(spark, odd, table, folder, files=5):
    df = read_table(spark, odd, table)
    key = "file_name" if "file_name" in df.columns else "page_id"
    df.repartition(files, key).write.parquet(f"{folder}/src")
    return f"{folder}/src"


OPTS = streams.StreamOptions(max_files_per_trigger=2)


def test_post_increments_stream(spark, odd, scratch):
    wh = Warehouse(spark, scratch, "t_stream_posts")
    wh.replace("post_fact", read_table(spark, odd, "post_fact"))
    seed = wh.table("post_fact").agg(F.max("seq_id")).first()[0]
    src = arrivals(spark, odd, "post_rows", scratch)
    streams.stream_post_increments(spark, src, wh, f"{scratch}/ck", OPTS)
    streams.stream_post_increments(spark, src, wh, f"{scratch}/ck", OPTS)  # restart: nothing new
    added = wh.table("post_fact").where(F.col("seq_id") > seed)
    n = stage_posts(read_table(spark, odd, "post_rows")).count()
    keys = sorted(r.seq_id for r in added.collect())
    assert keys == list(range(seed + 1, seed + n + 1))


def test_user_stream_ends_like_batch_merge(spark, odd, scratch):
    wh = Warehouse(spark, scratch, "t_stream_users")
    wh.replace("user_dim", read_table(spark, odd, "user_dim"))
    src = arrivals(spark, odd, "user_rows", scratch)
    streams.stream_user_increments(spark, src, wh, f"{scratch}/ck", dt.date(2021, 10, 31), OPTS)
    streams.stream_user_increments(spark, src, wh, f"{scratch}/ck", dt.date(2021, 10, 31), OPTS)
    batch = jobs.new_warehouse(spark, odd, "t_batch_users", tables=("user_dim",))
    from feedhouse.plans import loads

    want = loads.load_user_dimension(batch, read_table(spark, odd, "user_rows")).output.drop("updated_date")
    got = wh.table("user_dim").drop("updated_date")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_dedupe_stream(spark, odd, scratch):
    src = arrivals(spark, odd, "post_rows", scratch)
    streams.stream_dedupe_post_rows(spark, src, f"{scratch}/out", f"{scratch}/ck", OPTS)
    streams.stream_dedupe_post_rows(spark, src, f"{scratch}/out", f"{scratch}/ck", OPTS)
    got = spark.read.parquet(f"{scratch}/out")
    want = read_table(spark, odd, "post_rows").dropDuplicates(["file_name", "_c0"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(*got.columns).collect()), key=str)


def test_hourly_counts_stream(spark, odd, scratch):
    wh = Warehouse(spark, scratch, "t_stream_hourly")
    src = arrivals(spark, odd, "post_rows", scratch)
    streams.stream_hourly_post_counts(spark, src, wh, f"{scratch}/ck", OPTS)
    want = streams.hourly_post_counts(stage_posts(read_table(spark, odd, "post_rows")))
    got = wh.table("hourly_post_counts")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(*got.columns).collect()), key=str)


def test_post_listings_stream(spark, odd, scratch):
    src = arrivals(spark, odd, "listing_pages", scratch)
    schema = read_table(spark, odd, "listing_pages").schema
    streams.stream_post_listings(spark, src, schema, f"{scratch}/out", f"{scratch}/ck", OPTS)
    streams.stream_post_listings(spark, src, schema, f"{scratch}/out", f"{scratch}/ck", OPTS)
    got = streams.read_streamed_post_increments(spark, f"{scratch}/out")
    want = jobs.land_submission_listings(spark, odd).unionByName(jobs.land_comment_listings(spark, odd))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(*got.columns).collect()), key=str)


def test_replayed_post_batch_appends_once(spark, odd, scratch):
    # A batch that appended its rows but failed before logging its files is
    # replayed by the stream; the batch record makes the replay log only.
    wh = Warehouse(spark, scratch, "t_stream_replay")
    wh.replace("post_fact", read_table(spark, odd, "post_fact"))
    src = arrivals(spark, odd, "post_rows", scratch, files=1)
    streams.stream_post_increments(spark, src, wh, f"{scratch}/ck", streams.StreamOptions())
    appended = wh.count("post_fact")
    # forget the logging, as if the batch failed right after appending
    wh.publish("load_log", wh.table("load_log").where(F.col("target") != "post_fact"))
    batch = spark.read.parquet(src)
    streams.append_post_batch(spark, wh, f"{scratch}/ck", batch, 0)
    assert wh.count("post_fact") == appended
    assert wh.logged_files("post_fact").count() == batch.select("file_name").distinct().count()


def test_rows_of_earlier_batches_are_not_broadcast(spark, scratch, monkeypatch, capsys):
    wh = Warehouse(spark, scratch, "t_stream_seen")
    wh.create_if_absent("post_fact", POST_FACT_SCHEMA)
    replace = wh.replace
    monkeypatch.setattr(wh, "replace", lambda table, df: (df.explain(), replace(table, df))[1])
    schema = landing_schema("post")
    for batch_id in range(2):
        # Made up for the test: one file that arrives in two parts.
        cells = {"file_name": "comments_2021_10_01-01_00_00_AM.csv", "_c0": str(batch_id)}
        batch = spark.createDataFrame([tuple(cells.get(f.name) for f in schema)], schema)
        streams.append_post_batch(spark, wh, f"{scratch}/ck", batch, batch_id)
    assert wh.table("post_fact").count() == 2
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "row_index" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
