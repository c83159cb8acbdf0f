"""A post fact in batches, one for each day of landed files, that are replaced singly.

Files may land late, and a day may turn out to be wrong. Each day's rows are then
loaded anew, under keys above all others, while the rest of the fact stays as it is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions import scalars as S
from feedhouse.operators.keys import dense_keys
from feedhouse.operators.staging import stage_posts
from feedhouse.schemas import POST_FACT_COLUMNS
from feedhouse.sources.warehouse import StoredWarehouse

PREFIX = "post_fact_of_"


def number_posts(staged: DataFrame, seed: int) -> DataFrame:
    """Staged posts as fact rows, numbered from ``seed + 1``: submissions before
    comments, then by stamp, file name and row index."""
    ordered = staged.withColumns({"_kind": (F.col("kind") != "submission").cast("int"), "_hour": F.date_trunc("hour", "stamp")})
    return dense_keys(ordered, ["stamp", "file_name"], "row_index", seed, group_order=["_kind", "_hour"]).select(*POST_FACT_COLUMNS)


def batched_fact(wh: StoredWarehouse) -> DataFrame:
    """The whole fact: its batches with their ``batch_day``, and the rows from
    before there were any, which have none."""
    older = wh.table("post_fact").select(F.lit(None).cast("date").alias("batch_day"), *POST_FACT_COLUMNS)
    batches = wh.tables_like(PREFIX)
    return older.unionByName(batches) if batches is not None else older


def reload_day(wh: StoredWarehouse, post_rows: DataFrame, day: date) -> DataFrame:
    """Replace the batch of ``day`` (UTC) with all of its files in ``post_rows``,
    whether they were loaded before or not, and return the whole fact.

    The old batch is read until the new one is complete. Loading again, also after a
    stop, gives the same rows and keys. A day without files leaves an empty batch.
    """
    named = F.col("file_name").contains(f"{day:%Y_%m_%d}-")  # reaches the scan; the stamp decides
    staged = wh.replace("stg_post", stage_posts(post_rows.where(named & (S.timestamp_to_date(S.stamp_from_file_name("file_name")) == F.lit(day)))))
    others = batched_fact(wh).where(F.col("batch_day").isNull() | (F.col("batch_day") != F.lit(day)))
    rows = number_posts(staged, others.agg(F.max("seq_id")).first()[0] or 0)
    wh.replace(f"{PREFIX}{day:%Y_%m_%d}", rows.select(F.lit(day).alias("batch_day"), *POST_FACT_COLUMNS))
    wh.log_files(staged.select("file_name").distinct().join(wh.logged_files("post_fact"), "file_name", "left_anti"), "post_fact", distinct=False)
    return batched_fact(wh)
