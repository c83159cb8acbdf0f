"""Loads are repeatable: logged files are skipped, resumes equal full runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.plans import loads
from feedhouse.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_user_load_rerun_changes_nothing(spark, odd):
    wh = jobs.new_warehouse(spark, odd, "test_user_rerun")
    first = loads.load_user_dimension(wh, read_table(spark, odd, "user_rows"))
    after_first = rows(wh.table("user_dim"))
    assert first.files_loaded > 0
    second = loads.load_user_dimension(wh, read_table(spark, odd, "user_rows"))
    assert second.files_loaded == 0 and second.rejected_count == 0
    assert rows(wh.table("user_dim")) == after_first


def test_rejected_rows_are_null_ids(spark, odd):
    wh = jobs.new_warehouse(spark, odd, "test_rejects")
    result = loads.load_community_dimension(wh, read_table(spark, odd, "community_rows"))
    assert result.rejected.where(F.col("id").isNotNull()).count() == 0
    assert result.rejected_count == result.rejected.count()


def test_post_load_twice_appends_once(spark, odd):
    wh = jobs.new_warehouse(spark, odd, "test_post_twice")
    before = wh.count("post_fact")
    first = loads.load_post_fact(wh, read_table(spark, odd, "post_rows"), dt.date(2021, 10, 10))
    n = first.output.count()
    second = loads.load_post_fact(wh, read_table(spark, odd, "post_rows"), dt.date(2021, 10, 10))
    assert second.output.count() == 0
    assert wh.count("post_fact") == before + n


def test_backfill_resumed_equals_uninterrupted(spark, odd):
    full = jobs.new_warehouse(spark, odd, "test_backfill_full")
    post_rows = read_table(spark, odd, "post_rows")
    loads.backfill_post_fact(full, post_rows)
    resumed = jobs.new_warehouse(spark, odd, "test_backfill_resumed")
    # a run that stopped after two days, then a restart
    loads.load_post_fact(resumed, post_rows, dt.date(2021, 10, 1))
    loads.load_post_fact(resumed, post_rows, dt.date(2021, 10, 2))
    loads.backfill_post_fact(resumed, post_rows)
    assert rows(full.table("post_fact")) == rows(resumed.table("post_fact"))


def test_nightly_run_reports_each_target(spark, odd):
    out = {r.target: r for r in jobs.nightly_warehouse_run(spark, odd).collect()}
    assert list(out) == ["user_dim", "community_dim", "post_fact", "author"]
    assert out["author"].files_loaded == 0 and out["post_fact"].rejected == 0
    assert out["post_fact"].rows_after == read_table(spark, odd, "post_fact").count() + jobs.load_post_fact(spark, odd).count()


def test_compat_fact_appends_again_on_every_run(spark, odd):
    wh = jobs.new_warehouse(spark, odd, "test_compat_twice", tables=("post_fact",))
    base = wh.count("post_fact")
    a = loads.load_post_fact_compat(wh, read_table(spark, odd, "post_rows")).output.count()
    b = loads.load_post_fact_compat(wh, read_table(spark, odd, "post_rows")).output
    assert b.count() == a
    assert b.agg(F.min("seq_id")).first()[0] == base + a + 1


def test_failed_step_leaves_target_and_stops_later_steps(spark, odd):
    wh = jobs.new_warehouse(spark, odd, "test_nightly_failure")
    communities_before = rows(wh.table("community_dim"))
    facts_before = wh.count("post_fact")
    broken = read_table(spark, odd, "community_rows").drop("id")  # a landing table missing its key column
    try:
        loads.nightly_warehouse_run(
            wh, read_table(spark, odd, "user_rows"), broken, read_table(spark, odd, "post_rows"),
            dt.date(2021, 10, 31), dt.date(2021, 10, 10),
        )
        raised = False
    except loads.NightlyRunError as error:
        raised, finished = True, [r.target for r in error.finished]
    assert raised and finished == ["user_dim"]
    assert rows(wh.table("community_dim")) == communities_before
    assert wh.count("post_fact") == facts_before
    assert not wh.exists("author")


def test_every_incoming_id_appears_once(spark, odd):
    wh = jobs.new_warehouse(spark, odd, "test_unique_ids")
    user_rows = read_table(spark, odd, "user_rows")
    out = loads.load_user_dimension(wh, user_rows, dt.date(2021, 10, 31)).output
    incoming = {r.id for r in user_rows.where(F.col("id").isNotNull()).select("id").distinct().collect()}
    counts = {r.id: r["count"] for r in out.where(F.col("id").isin(list(incoming))).groupBy("id").count().collect()}
    logged = {r.file_name for r in read_table(spark, odd, "load_log").where(F.col("target") == "user_dim").collect()}
    fresh = {r.id for r in user_rows.where(~F.col("file_name").isin(list(logged)) & F.col("id").isNotNull()).collect()}
    assert all(counts[i] == 1 for i in fresh)


def stop_at(monkeypatch, wh, method, table, after):
    """Make the warehouse fail once around a call for ``table``."""
    real = getattr(wh, method)

    def failing(name, *args, **kwargs):
        out = real(name, *args, **kwargs) if after or name != table else None
        if name == table:
            monkeypatch.setattr(wh, method, real)
            raise RuntimeError("stopped")
        return out

    monkeypatch.setattr(wh, method, failing)


@pytest.mark.parametrize(("table", "after"), [("post_fact", False), ("post_fact", True), ("load_log", False), ("load_log", True)])
def test_fact_loads_stopped_anywhere_equal_uninterrupted(spark, odd, monkeypatch, table, after):
    post_rows = read_table(spark, odd, "post_rows").where(
        F.col("file_name").contains("2021_10_10") | F.col("file_name").contains("2021_10_11")
    )
    full, stopped = (jobs.new_warehouse(spark, odd, f"test_stop_{n}", tables=("post_fact", "load_log")) for n in ("a", "b"))
    loads.backfill_post_fact(full, post_rows)
    stop_at(monkeypatch, stopped, "append", table, after)
    with pytest.raises(RuntimeError):
        loads.load_post_fact(stopped, post_rows, dt.date(2021, 10, 10))
    loads.backfill_post_fact(stopped, post_rows)
    assert rows(stopped.table("post_fact")) == rows(full.table("post_fact"))


@pytest.mark.parametrize(("method", "table", "after"), [("publish", "user_dim", False), ("append", "load_log", False), ("append", "load_log", True)])
def test_user_loads_stopped_anywhere_equal_uninterrupted(spark, odd, monkeypatch, full_user_load, method, table, after):
    user_rows = read_table(spark, odd, "user_rows")
    wh = jobs.new_warehouse(spark, odd, "test_user_stop", tables=("user_dim", "load_log"))
    stop_at(monkeypatch, wh, method, table, after)
    with pytest.raises(RuntimeError):
        loads.load_user_dimension(wh, user_rows, dt.date(2021, 10, 31))
    loads.load_user_dimension(wh, user_rows, dt.date(2021, 10, 31))
    assert (rows(wh.table("user_dim")), rows(wh.load_log().select("file_name", "target"))) == full_user_load


@pytest.fixture(scope="module")
def full_user_load(spark, odd):
    wh = jobs.new_warehouse(spark, odd, "test_user_full", tables=("user_dim", "load_log"))
    loads.load_user_dimension(wh, read_table(spark, odd, "user_rows"), dt.date(2021, 10, 31))
    return rows(wh.table("user_dim")), rows(wh.load_log().select("file_name", "target"))


def test_old_versions_go_when_asked(spark, odd):
    wh = jobs.new_warehouse(spark, odd, "test_versions", tables=("user_dim", "load_log"))
    for day in (30, 31):
        loads.load_user_dimension(wh, read_table(spark, odd, "user_rows"), dt.date(2021, 10, day))
    left = rows(wh.table("user_dim"))
    wh.drop_old_versions()
    assert rows(wh.table("user_dim")) == left
    assert len([f for f in os.listdir(f"{wh.root}/versions".removeprefix("file:")) if not f.endswith("_files")]) == 1


def test_failed_publish_keeps_every_old_row(spark, odd):
    wh = jobs.new_warehouse(spark, odd, "test_publish", tables=("user_dim",))
    before = rows(wh.table("user_dim"))
    broken = wh.table("user_dim").withColumn("id", F.when(F.rand() >= 0, F.raise_error(F.lit("fails while writing"))))
    with pytest.raises(Exception):
        wh.publish("user_dim", broken)
    assert rows(wh.table("user_dim")) == before
    wh.publish("user_dim", wh.table("user_dim").where("id is not null"))
    assert rows(wh.table("user_dim")) == [r for r in before if r[0] is not None]
