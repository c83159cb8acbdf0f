"""Structured Streaming jobs over landed increments and fetched pages.

Sources are folders that receive files as they land: landed rows as Parquet
files in the landing-table shape (``file_name``, ``_c0`` and text columns),
or fetched listing pages. Each stream keeps its progress in a checkpoint
folder, so a file is read once across restarts, and each sink is written so
that replaying a micro-batch after a failure does not repeat its effect:

* fact appends skip files already in the load log, and record each
  batch's key range before appending so a replay never appends twice;
* dimension merges only apply a row newer (in arrival order) than the one
  already applied for its id;
* landed pages and quarantined pages are written under the micro-batch id
  with overwrite;
* running counts are absolute values from the stream's state, upserted by key.

Every job can run continuously (``trigger`` a processing-time interval) or
drain what has landed and stop (``available_now``, the default).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse.functions import scalars as S
from feedhouse.operators.keys import dense_keys
from feedhouse.operators.merge import latest_per_key, merge_dimension
from feedhouse.operators.staging import conform_posts, stage_posts, stage_users
from feedhouse.schemas import LOAD_LOG_SCHEMA, POST_FACT_COLUMNS, USER_DIM_COLUMNS, landing_schema
from feedhouse.sources import increments, listings
from feedhouse.sources.warehouse import Warehouse


@dataclass
class StreamOptions:
    """How a stream is triggered: drain and stop, or run every interval."""

    available_now: bool = True
    processing_time: str | None = None
    max_files_per_trigger: int | None = None


def _start(writer, opts: StreamOptions) -> StreamingQuery:
    if opts.available_now or not opts.processing_time:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=opts.processing_time)
    return writer.start()


def landing_stream(spark: SparkSession, folder: str, entity: str, opts: StreamOptions) -> DataFrame:
    """Landed rows of ``entity`` arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(landing_schema(entity))
    if opts.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", opts.max_files_per_trigger)
    return reader.parquet(folder)


def pages_stream(spark: SparkSession, folder: str, schema, opts: StreamOptions) -> DataFrame:
    """Fetched listing pages arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schema)
    if opts.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", opts.max_files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


# --- post increments into the fact ---------------------------------------------------------


def _max_key(wh: Warehouse) -> int:
    return int(wh.table("post_fact").agg(F.max("seq_id")).first()[0] or 0)


def append_post_batch(spark: SparkSession, wh: Warehouse, checkpoint: str, batch: DataFrame, batch_id: int) -> None:
    """Append one micro-batch of landed post rows to ``post_fact`` exactly once.

    Files that another load has logged for ``post_fact`` are dropped, as are
    rows that an earlier micro-batch appended; the rest are staged and numbered from the current largest key. The batch's key
    seed and row count go to ``post_stream_batches`` before the rows are
    appended, and the files are logged after. A replay of the same batch
    finds its record: if the fact already reaches the recorded last key only
    the logging is redone, otherwise the rows are appended with the recorded
    seed.
    """
    wh.create_if_absent("load_log", LOAD_LOG_SCHEMA)
    wh.create_if_absent(
        "post_stream_batches",
        spark.createDataFrame([], "checkpoint string, batch_id bigint, seed bigint, rows bigint").schema,
    )
    wh.create_if_absent("post_stream_rows", "checkpoint string, batch_id bigint, file_name string, row_index bigint")
    streamed = wh.table("post_stream_rows").where(F.col("checkpoint") == checkpoint)
    # A file can arrive in parts: those this stream has begun are told apart by row.
    elsewhere = wh.logged_files("post_fact").join(streamed.select("file_name").distinct(), "file_name", "left_anti")
    # Stored, these keys take a small part of the memory they take when read, so Spark
    # would send all of them through the driver to every executor.
    seen = streamed.where(F.col("batch_id") < batch_id).select("file_name", "row_index").hint("merge")
    fresh = stage_posts(batch.join(elsewhere, "file_name", "left_anti")).join(seen, ["file_name", "row_index"], "left_anti")
    staged = wh.replace("stg_post_stream", fresh)
    n = staged.count()
    if n == 0:
        return
    record = (
        wh.table("post_stream_batches")
        .where((F.col("checkpoint") == checkpoint) & (F.col("batch_id") == batch_id))
        .select("seed", "rows")
        .first()
    )
    if record is None:
        seed = _max_key(wh)
        wh.append(
            "post_stream_batches",
            spark.createDataFrame([(checkpoint, batch_id, seed, n)], wh.table("post_stream_batches").schema),
        )
    else:
        seed = int(record["seed"])
    if record is None or streamed.where(F.col("batch_id") == batch_id).isEmpty():
        keys = staged.select(F.lit(checkpoint).alias("checkpoint"), F.lit(batch_id).cast("bigint").alias("batch_id"), "file_name", "row_index")
        wh.append("post_stream_rows", keys)
    if record is None or _max_key(wh) < seed + n:
        ordered = staged.withColumn("_kind_rank", F.when(F.col("kind") == "submission", 0).otherwise(1))
        rows = dense_keys(ordered, ["_kind_rank", "stamp", "file_name"], "row_index", seed)
        wh.append("post_fact", rows.select(*POST_FACT_COLUMNS))
    wh.log_files(staged, "post_fact")


def stream_post_increments(
    spark: SparkSession,
    folder: str,
    wh: Warehouse,
    checkpoint: str,
    opts: StreamOptions | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Append each landed post file to ``post_fact`` once, under new dense keys
    (see :func:`append_post_batch`)."""
    opts = opts or StreamOptions()

    def append(batch: DataFrame, batch_id: int) -> None:
        append_post_batch(spark, wh, checkpoint, batch, batch_id)

    stream = landing_stream(spark, folder, "post", opts)
    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _run(_start(writer, opts), wait)


# --- user increments into the dimension ----------------------------------------------------


def stream_user_increments(
    spark: SparkSession,
    folder: str,
    wh: Warehouse,
    checkpoint: str,
    as_of: date | None = None,
    opts: StreamOptions | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Merge landed user files into ``user_dim`` as they arrive.

    The arrival key (stamp, file name, row index) of the row applied for
    each id is kept in ``user_dim_applied``; a batch only applies a row
    later than that, so files arriving out of stamp order, and replayed
    batches, end in the same values as one batch merge over all files.
    Null ids are appended to ``rejected_user``.
    """
    opts = opts or StreamOptions()
    attrs = [c for c in USER_DIM_COLUMNS if c != "updated_date"]
    applied_schema = "id string, stamp timestamp, file_name string, row_index bigint"
    wh.create_if_absent("user_dim_applied", spark.createDataFrame([], applied_schema).schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        staged = wh.replace("stg_user_stream", stage_users(batch))
        rejected = staged.where(F.col("id").isNull())
        if not rejected.isEmpty():
            if wh.exists("rejected_user"):
                # a replayed batch must not reject its rows twice
                rejected = rejected.join(wh.table("rejected_user"), ["file_name", "row_index"], "left_anti")
            wh.append("rejected_user", rejected)
        latest = latest_per_key(staged, [*attrs, "stamp", "file_name", "row_index"])
        applied = wh.table("user_dim_applied").select(
            "id", F.struct("stamp", "file_name", "row_index").alias("_applied")
        )
        newer = (
            latest.join(applied, "id", "left")
            .where(F.col("_applied").isNull() | (F.struct("stamp", "file_name", "row_index") > F.col("_applied")))
            .drop("_applied")
        )
        newer = wh.replace("stg_user_newer", newer)
        if newer.isEmpty():
            return
        day = as_of or datetime.now(timezone.utc).date()
        wh.publish("user_dim", merge_dimension(wh.table("user_dim"), newer.select(*attrs), day, USER_DIM_COLUMNS))
        keep = wh.table("user_dim_applied").join(newer.select("id"), "id", "left_anti")
        wh.publish("user_dim_applied", keep.unionByName(newer.select("id", "stamp", "file_name", "row_index")))

    stream = landing_stream(spark, folder, "user", opts)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(_start(writer, opts), wait)


# --- de-duplicated post rows ---------------------------------------------------------------


def stream_dedupe_post_rows(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    opts: StreamOptions | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Pass each landed post row ``(file_name, _c0)`` downstream once.

    Streaming ``dropDuplicates`` keeps the seen keys in the checkpointed
    state store, so a copy arriving in a later micro-batch, or after a
    restart, is dropped too. Rows go to Parquet files under ``out``.
    """
    opts = opts or StreamOptions()
    stream = landing_stream(spark, folder, "post", opts).dropDuplicates(["file_name", "_c0"])
    writer = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _run(_start(writer.outputMode("append"), opts), wait)


# --- hourly counts -------------------------------------------------------------------------


def hourly_post_counts(staged: DataFrame) -> DataFrame:
    """Posts, comments and total score per community and UTC creation hour."""
    return (
        staged.where(F.col("created_ts").isNotNull() & F.col("subreddit_id").isNotNull())
        .groupBy("subreddit_id", S.truncate_to_utc_hour("created_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("kind") == "comment", 1)).alias("comments"),
            F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
        )
    )


def stream_hourly_post_counts(
    spark: SparkSession,
    folder: str,
    wh: Warehouse,
    checkpoint: str,
    opts: StreamOptions | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep ``hourly_post_counts`` current as post files land.

    Rows are de-duplicated by ``(file_name, _c0)`` in the stream's state,
    counted per (community, hour) with no watermark, so a late row still
    counts, and each micro-batch's changed counts are upserted by key.
    """
    opts = opts or StreamOptions()
    schema = "subreddit_id string, hour timestamp, posts bigint, comments bigint, total_score bigint"
    wh.create_if_absent("hourly_post_counts", spark.createDataFrame([], schema).schema)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed = wh.replace("stg_hourly_changed", changed)
        if changed.isEmpty():
            return
        kept = wh.table("hourly_post_counts").join(changed.select("subreddit_id", "hour"), ["subreddit_id", "hour"], "left_anti")
        wh.publish("hourly_post_counts", kept.unionByName(changed))

    rows = landing_stream(spark, folder, "post", opts).dropDuplicates(["file_name", "_c0"])
    counts = hourly_post_counts(conform_posts(rows))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(_start(writer, opts), wait)


# --- listing pages into landed post rows ---------------------------------------------------


def stream_post_listings(
    spark: SparkSession,
    folder: str,
    page_schema,
    out: str,
    checkpoint: str,
    opts: StreamOptions | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Flatten submission and comment pages into landed post increments as
    they are fetched.

    Each micro-batch writes its rejected pages to ``<out>/quarantine`` and
    its increments as CSV to ``<out>/increments``, both under the batch id
    with overwrite, so a replayed batch replaces its own output instead of
    adding to it.
    """
    opts = opts or StreamOptions()

    def land(pages: DataFrame, batch_id: int) -> None:
        posts = pages.where(F.col("entity").isin("submission", "comment"))
        listings.quarantine_pages(posts).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        increments.write_increments(
            listings.flatten_posts(posts), f"{out}/increments/batch_id={batch_id}", "post", mode="overwrite"
        )

    stream = pages_stream(spark, folder, page_schema, opts)
    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _run(_start(writer, opts), wait)


def read_streamed_post_increments(spark: SparkSession, out: str) -> DataFrame:
    """Landed post rows written by :func:`stream_post_listings`."""
    landed = increments.read_written_increments(spark, f"{out}/increments", "post")
    return landed.select("file_name", F.col("_c0").cast("bigint").alias("row_index"), *[
        c for c in landed.columns if c not in ("file_name", "_c0", "batch_id")
    ])


__all__ = [
    "StreamOptions",
    "hourly_post_counts",
    "read_streamed_post_increments",
    "append_post_batch",
    "stream_dedupe_post_rows",
    "stream_hourly_post_counts",
    "stream_post_increments",
    "stream_post_listings",
    "stream_user_increments",
]
