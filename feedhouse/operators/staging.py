"""Conform landed increment rows to typed staging rows.

Landed rows are text exactly as read from the increment files. Staging reads
them leniently (see :mod:`feedhouse.functions.scalars`), keeps the file name,
row index and file stamp for lineage and ordering, and counts a file landed
twice once: copies share ``(file_name, _c0)``.

The de-duplication finds repeated row keys through a 64-bit hash of the key
and de-duplicates just those rows (see :func:`distinct_rows`), so the full
rows of the landing table are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions import scalars as S
from feedhouse.operators.joins import BROADCAST_ROW_LIMIT
from feedhouse.session import checkpoint_root

ROW_KEY = ["file_name", "_c0"]

# Arrival order of landed rows: file stamp, then file name, then row index.
ARRIVAL_ORDER = ["stamp", "file_name", "row_index"]


def distinct_rows(landed: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per ``(file_name, _c0)``; redelivered copies count once.

    Copies are rare and whole-file, so full rows are not shuffled to find
    them: an aggregate over a 64-bit hash of the row key finds the hashes
    seen more than once. That set is checkpointed and counted; when it has
    at most ``broadcast_limit`` hashes it is broadcast, rows whose hash is
    seen once pass straight through, and only the others are de-duplicated
    on the exact key (a hash collision merely sends two distinct rows down
    the exact path). A larger set means copies are common, and the rows are
    de-duplicated by one shuffle on the exact key instead.
    """
    checkpoint_root(landed.sparkSession)
    repeated = (
        landed.select(F.xxhash64(*ROW_KEY).alias("_row_hash"))
        .groupBy("_row_hash")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("_row_hash")
        .checkpoint()
    )
    copies = repeated.count()
    if not copies:
        return landed
    if copies > broadcast_limit:
        return landed.dropDuplicates(ROW_KEY)
    hashed = landed.withColumn("_row_hash", F.xxhash64(*ROW_KEY))
    single = hashed.join(F.broadcast(repeated), "_row_hash", "left_anti").drop("_row_hash")
    copies = hashed.join(F.broadcast(repeated), "_row_hash", "left_semi").drop("_row_hash").dropDuplicates(ROW_KEY)
    return single.unionByName(copies)


def _lineage(landed: DataFrame) -> list[Column]:
    return [
        F.col("file_name"),
        S.lenient_long("_c0").alias("row_index"),
        S.stamp_from_file_name("file_name").alias("stamp"),
    ]


def _user_subscribers(landed: DataFrame) -> Column:
    if "own_subscribers" in landed.columns:
        return F.coalesce(F.col("subscribers"), F.col("own_subscribers"))
    return F.col("subscribers")


def conform_users(landed: DataFrame, compat: bool = False) -> DataFrame:
    """Landed user rows to staging rows (no de-duplication).

    ``compat`` keeps the legacy reading: flags accept integer text only,
    the subscriber count stays text and the creation day is 'yyyy-MM-dd' text.
    """
    flag = S.plain_flag_to_int if compat else S.flag_to_int
    subscribers = _user_subscribers(landed)
    day = S.epoch_to_date("created_utc")
    return landed.select(
        *_lineage(landed),
        F.col("id"),
        S.strip_name_prefix("user_name").alias("user_name"),
        F.col("name").alias("id_name"),
        flag("over18").alias("over18"),
        F.col("profile_img"),
        F.col("subreddit_type"),
        (subscribers if compat else S.lenient_long(subscribers)).alias("subscribers"),
        F.col("url"),
        flag("user_is_contributor").alias("user_is_contributor"),
        flag("user_is_moderator").alias("user_is_moderator"),
        flag("user_is_subscriber").alias("user_is_subscriber"),
        (F.date_format(day, "yyyy-MM-dd") if compat else day).alias("created_date"),
    )


def conform_communities(landed: DataFrame, compat: bool = False) -> DataFrame:
    """Landed community rows to staging rows (no de-duplication).

    Text columns, descriptions included, are copied unchanged.
    """
    flag = S.plain_flag_to_int if compat else S.flag_to_int
    day = S.epoch_to_date("created_utc")
    return landed.select(
        *_lineage(landed),
        F.col("id"),
        F.col("name").alias("id_name"),
        F.col("subreddit_name"),
        F.col("subreddit_type"),
        F.col("description"),
        (F.col("subscribers") if compat else S.lenient_long("subscribers")).alias("subscribers"),
        F.col("url"),
        flag("user_is_contributor").alias("user_is_contributor"),
        flag("user_is_moderator").alias("user_is_moderator"),
        flag("user_is_subscriber").alias("user_is_subscriber"),
        F.col("title"),
        (F.date_format(day, "yyyy-MM-dd") if compat else day).alias("created_date"),
    )


def post_kind(file_name: Column | str = "file_name") -> Column:
    """'comment' for files named 'comments_*', else 'submission'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(c.startswith("comments_"), F.lit("comment")).otherwise(F.lit("submission"))


def conform_posts(landed: DataFrame, compat: bool = False) -> DataFrame:
    """Landed submission and comment rows to one typed post shape.

    ``created_ts`` is the instant of the integer epoch seconds and
    ``created_date`` its UTC day. ``compat`` reads ``likes`` as integer text
    only and keeps ``created_date`` as 'yyyy-MM-dd' text.
    """
    seconds = S.epoch_seconds("created_utc")
    day = S.seconds_to_date(seconds)
    return landed.select(
        *_lineage(landed),
        post_kind().alias("kind"),
        F.col("author"),
        F.col("author_flair_text"),
        F.col("post_text"),
        (S.plain_flag_to_int if compat else S.flag_to_int)("likes").alias("likes"),
        F.col("subreddit"),
        F.col("subreddit_id"),
        F.col("parent_id"),
        S.seconds_to_timestamp(seconds).alias("created_ts"),
        (F.date_format(day, "yyyy-MM-dd") if compat else day).alias("created_date"),
        S.lenient_int("score").alias("score"),
        F.col("post_url"),
    )


def stage_users(user_rows: DataFrame) -> DataFrame:
    """Typed user staging rows, one per distinct ``(file_name, _c0)``."""
    return conform_users(distinct_rows(user_rows))


def stage_communities(community_rows: DataFrame) -> DataFrame:
    """Typed community staging rows, one per distinct ``(file_name, _c0)``."""
    return conform_communities(distinct_rows(community_rows))


def stage_posts(post_rows: DataFrame) -> DataFrame:
    """Typed post staging rows, one per distinct ``(file_name, _c0)``."""
    return conform_posts(distinct_rows(post_rows))


def arrival_key(*cols: str) -> Column:
    """Struct that orders rows by arrival (stamp, file name, row index).

    Structs compare field by field with NULL lowest, so ``max_by`` and
    ``min_by`` over it pick the latest or earliest row per group with a
    partial aggregate instead of a sort.
    """
    names = cols or tuple(ARRIVAL_ORDER)
    return F.struct(*[F.col(c) for c in names])
