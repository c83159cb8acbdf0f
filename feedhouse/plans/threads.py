"""Comment threads in the order in which they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions import scalars as S
from feedhouse.operators.keys import dense_keys
from feedhouse.operators.linked_lists import sums_from_start
from feedhouse.operators.ordered import join_null_safe, previous_value
from feedhouse.operators.staging import arrival_key, distinct_rows
from feedhouse.session import checkpoint_root

# Best first: highest score, then earliest, then by place in the landed files; nulls last.
READING_ORDER = ["low", "late", "no_file", "file_name", "no_row", "row_index"]


def latest_comments(landed: DataFrame) -> DataFrame:
    """One row per comment id with the values of its latest landed row, and every
    row without an id."""
    rows = distinct_rows(landed).select(
        "id",
        "link_id",
        "parent_id",
        "author",
        S.lenient_int("score").alias("score"),
        S.epoch_to_timestamp("created_utc").alias("created_ts"),
        "file_name",
        S.lenient_long("_c0").alias("row_index"),
        S.stamp_from_file_name("file_name").alias("stamp"),
    )
    values = F.struct(*(c for c in rows.columns if c != "id"))
    named = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(values, arrival_key()).alias("latest"))
    return named.select("id", "latest.*").unionByName(rows.where(F.col("id").isNull()))


def comment_thread_view(landed: DataFrame) -> DataFrame:
    """Every comment with its ``position`` in its thread, its ``depth`` and the number
    of ``answers`` below it.

    A comment is followed by everything below it, best answers first. Comments that
    answer something outside their thread, or that never landed, stand at the top.
    Comments in or below a loop of parents have no position, depth or answers.

    A thread is read as one list, in which each comment opens, its answers follow, and
    it closes. Positions and depths are sums along that list, so neither a thread of
    any size nor an exchange of any depth is ever held in one task.
    """
    checkpoint_root(landed.sparkSession)
    comments = dense_keys(latest_comments(landed), ["stamp", "file_name"], "row_index", 0, out="node").drop("stamp").checkpoint()
    parents = comments.where(F.col("id").isNotNull()).select("link_id", F.col("id").alias("up"), F.col("node").alias("parent"))
    answered = F.when(F.col("parent_id").startswith("t1_"), F.substring("parent_id", 4, 1 << 30))
    ranked = join_null_safe(comments.withColumn("up", answered), parents, ["link_id", "up"]).select(
        "node",
        "link_id",
        "parent",
        F.coalesce(-F.col("score").cast("bigint"), F.lit(1 << 40)).alias("low"),
        F.coalesce(F.unix_seconds("created_ts"), F.lit(1 << 40)).alias("late"),
        F.col("file_name").isNull().alias("no_file"),
        "file_name",
        F.col("row_index").isNull().alias("no_row"),
        "row_index",
    )
    # answers to one comment are put in order by score and hour, then joined up
    ranked = ranked.withColumn("part", F.struct("low", F.floor(F.col("late") / 3600).alias("hour"))).checkpoint()
    placed = previous_value(ranked, ["link_id", "parent"], READING_ORDER, "part", "node", "sibling")
    last = ranked.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.max_by("node", F.struct(*READING_ORDER)).alias("last"))

    def opens(node: str):
        return F.col(node) * 2

    def closes(node: str):
        return F.col(node) * 2 + 1

    start = placed.select(
        opens("node").alias("item"), F.coalesce(closes("sibling"), opens("parent")).alias("before"), F.lit(1).cast("bigint").alias("opened"), F.lit(1).cast("bigint").alias("open")
    )
    end = comments.select("node").join(last, "node", "left").select(
        closes("node").alias("item"), F.coalesce(closes("last"), opens("node")).alias("before"), F.lit(0).cast("bigint").alias("opened"), F.lit(-1).cast("bigint").alias("open")
    )
    sums = sums_from_start(start.unionByName(end), ["opened", "open"])
    at_start = F.col("item") % 2 == 0
    found = sums.groupBy(F.floor(F.col("item") / 2).alias("node")).agg(
        F.max(F.when(at_start, F.col("opened"))).alias("position"),
        F.max(F.when(at_start, F.col("open"))).alias("depth"),
        (F.max("opened") - F.min("opened")).alias("answers"),
    )
    return comments.join(found, "node", "left").select(
        "link_id", "position", "depth", "id", "author", "score", "created_ts", "answers", "file_name", "row_index"
    )
