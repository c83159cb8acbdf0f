"""Warehouse loads: dimensions, the post fact, authors and the nightly run.

Each load reads landed rows, replaces its staging table, computes the new
rows from the staged table (so the increment is parsed once), writes them
durably and records the loaded increment files in the load log, which makes
a rerun a no-op. Paths, database and run date are all arguments.

The ``*_compat`` loads apply the legacy loading rules row for row, including
their known defects, for side-by-side validation.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions import scalars as S
from feedhouse.operators.keys import dense_keys
from feedhouse.operators.merge import latest_per_key, merge_dimension, merge_dimension_compat
from feedhouse.operators.staging import (
    conform_communities,
    conform_posts,
    conform_users,
    stage_communities,
    stage_posts,
    stage_users,
)
from feedhouse.schemas import (
    AUTHOR_COLUMNS,
    AUTHOR_SCHEMA,
    COMMUNITY_DIM_COLUMNS,
    POST_FACT_COLUMNS,
    USER_DIM_COLUMNS,
)
from feedhouse.sources.warehouse import Warehouse

def _today() -> date:
    return datetime.now(timezone.utc).date()

# Names of staging tables per load.
STAGING = {"user_dim": "stg_user", "community_dim": "stg_community", "post_fact": "stg_post", "author": "stg_author"}


@dataclass
class LoadResult:
    """Outcome of one load: the resulting rows and what the load did."""

    target: str
    output: DataFrame
    rows_after: int = 0
    files_loaded: int = 0
    rejected_count: int = 0
    rejected: DataFrame | None = field(default=None, repr=False)


class NightlyRunError(RuntimeError):
    """A step of the nightly run failed; ``finished`` has the outcomes of the
    steps before it, and the cause is the step's own error."""

    def __init__(self, finished: list[LoadResult]):
        super().__init__(f"nightly run stopped after {[r.target for r in finished]}")
        self.finished = finished


class LoadCheckError(RuntimeError):
    """A target's row count after loading differs from the rows written."""


def _check_count(wh: Warehouse, target: str, expected: int) -> int:
    actual = wh.count(target)
    if actual != expected:
        raise LoadCheckError(f"{target}: {actual} rows after loading, {expected} written")
    return actual


def _unlogged(wh: Warehouse, landed: DataFrame, target: str) -> DataFrame:
    return landed.join(wh.logged_files(target), "file_name", "left_anti")


def _load_dimension(
    wh: Warehouse, landed: DataFrame, target: str, stage_fn, columns: list[str], as_of: date | None
) -> LoadResult:
    as_of = as_of or _today()
    wh.settle(target)
    staged = wh.replace(STAGING[target], stage_fn(_unlogged(wh, landed, target)))
    rejected = wh.replace(f"rejected_{target}", staged.where(F.col("id").isNull()))
    # One row per incoming id; read twice by the merge, so written once.
    latest = wh.replace(f"{STAGING[target]}_latest", latest_per_key(staged, [c for c in columns if c != "updated_date"]))
    merged = merge_dimension(wh.table(target), latest, as_of, columns)
    wh.publish(target, merged, files=staged)
    rows_after = _check_count(wh, target, wh.last_published_rows)
    outcome = staged.agg(
        F.count_distinct("file_name").alias("files"), F.count(F.when(F.col("id").isNull(), 1)).alias("rejected")
    ).first()
    return LoadResult(
        target=target,
        output=wh.table(target),
        rows_after=rows_after,
        files_loaded=int(outcome["files"]),
        rejected_count=int(outcome["rejected"]),
        rejected=rejected,
    )


def load_user_dimension(wh: Warehouse, user_rows: DataFrame, as_of: date | None = None) -> LoadResult:
    """Merge unloaded user increments into ``user_dim``.

    Matched ids take their latest increment row stamped ``as_of``, new ids
    are inserted unstamped, absent ids are kept and null ids are returned as
    rejected rows, from the table ``rejected_user_dim``.
    """
    return _load_dimension(wh, user_rows, "user_dim", stage_users, USER_DIM_COLUMNS, as_of)


def load_community_dimension(wh: Warehouse, community_rows: DataFrame, as_of: date | None = None) -> LoadResult:
    """Merge unloaded community increments (both feeds) into ``community_dim``."""
    return _load_dimension(wh, community_rows, "community_dim", stage_communities, COMMUNITY_DIM_COLUMNS, as_of)


def _load_dimension_compat(
    wh: Warehouse, landed: DataFrame, target: str, conform_fn, columns: list[str], as_of: date | None
) -> LoadResult:
    as_of = as_of or _today()
    staged = wh.replace(STAGING[target], conform_fn(landed, compat=True))
    merged = merge_dimension_compat(wh.table(target), staged, as_of, columns)
    # The legacy dimension holds counts and days as text.
    out = wh.publish(target, merged, replace_schema=True)
    return LoadResult(target=target, output=out, rows_after=wh.last_published_rows)


def load_user_dimension_compat(wh: Warehouse, user_rows: DataFrame, as_of: date | None = None) -> LoadResult:
    """The legacy user merge over every landed row (copies included,
    load log ignored); ``user_dim`` is overwritten with its text-typed result."""
    return _load_dimension_compat(wh, user_rows, "user_dim", conform_users, USER_DIM_COLUMNS, as_of)


def load_community_dimension_compat(
    wh: Warehouse, community_rows: DataFrame, as_of: date | None = None
) -> LoadResult:
    """The legacy community merge, which reads only new-feed files."""
    new_feed = community_rows.where(F.col("file_name").startswith("new_subreddits"))
    return _load_dimension_compat(wh, new_feed, "community_dim", conform_communities, COMMUNITY_DIM_COLUMNS, as_of)


# --- post fact ---------------------------------------------------------------------------


def _max_seq_id(wh: Warehouse) -> int:
    if not wh.exists("post_fact"):
        return 0
    value = wh.table("post_fact").agg(F.max("seq_id")).first()[0]
    return int(value or 0)


# A fact load's keyed rows and their files, kept until every file is logged.
PENDING, PENDING_FILES = "post_fact_pending", "post_fact_pending_files"


def _plan_posts(wh: Warehouse, landed: DataFrame) -> None:
    """Stage unloaded post rows, fix their keys and write both down, so that
    the load can be finished from there whenever it stops."""
    staged = wh.replace(
        STAGING["post_fact"], stage_posts(_unlogged(wh, landed, "post_fact")).withColumn("_day", S.timestamp_to_date("stamp"))
    )
    ordered = staged.withColumn("_kind_rank", F.when(F.col("kind") == "submission", 0).otherwise(1))
    ordered = ordered.withColumn("_hour", F.date_trunc("hour", "stamp"))
    keyed = dense_keys(
        ordered, ["stamp", "file_name"], "row_index", _max_seq_id(wh), group_order=["_day", "_kind_rank", "_hour"]
    )
    wh.replace(PENDING, keyed.select(*POST_FACT_COLUMNS, "_day"), partition_by=["_day"])
    # Written last: without its files, a batch isn't pending.
    wh.replace(PENDING_FILES, staged.select("_day", "file_name").distinct())


def _append_pending(wh: Warehouse, resuming: bool) -> None:
    """Append the pending rows day by day, logging each day's files before
    the next. When ``resuming``, rows whose keys the fact holds are left out,
    so a stop at any point neither loses nor repeats rows."""
    if not (wh.exists(PENDING) and wh.exists(PENDING_FILES)):
        return
    left = wh.table(PENDING_FILES).join(wh.logged_files("post_fact"), "file_name", "left_anti")
    if resuming:
        left = wh.replace("stg_post_resumed_files", left)
    for (day,) in left.select("_day").distinct().orderBy("_day").collect():
        rows = wh.table(PENDING).where(F.col("_day") == F.lit(day)).select(*POST_FACT_COLUMNS)
        if resuming and wh.exists("post_fact"):
            first = rows.agg(F.min("seq_id")).first()[0] or 0
            held = wh.table("post_fact").where(F.col("seq_id") >= first).select("seq_id")
            rows = wh.replace("stg_post_resumed", rows.join(held, "seq_id", "left_anti").select(*POST_FACT_COLUMNS))
        wh.append("post_fact", rows)
        wh.log_files(wh.table(PENDING_FILES).where(F.col("_day") == F.lit(day)), "post_fact", distinct=False)


def _load_posts(wh: Warehouse, landed: DataFrame) -> LoadResult:
    _append_pending(wh, resuming=True)
    seed, before = _max_seq_id(wh), wh.count("post_fact") if wh.exists("post_fact") else 0
    _plan_posts(wh, landed)
    _append_pending(wh, resuming=False)
    if not wh.exists("post_fact"):
        wh.append("post_fact", wh.table(PENDING).select(*POST_FACT_COLUMNS))
    return LoadResult(
        target="post_fact",
        output=wh.table("post_fact").where(F.col("seq_id") > seed),
        rows_after=_check_count(wh, "post_fact", before + wh.count(PENDING)),
        files_loaded=wh.count(PENDING_FILES),
    )


def load_post_fact(wh: Warehouse, post_rows: DataFrame, day: date | None = None) -> LoadResult:
    """Append one UTC day's unloaded submission and comment files to ``post_fact``.

    Keys continue from the largest existing ``seq_id``, numbering
    submissions before comments, then by stamp, file name and row index.
    Identical rows in different files stay separate observations. ``day``
    defaults to today (UTC). A load that stopped earlier is finished first.
    """
    day = day or _today()
    # The text test reaches the Parquet scan; the stamp decides.
    named = F.col("file_name").contains(day.strftime("%Y_%m_%d-"))
    return _load_posts(wh, post_rows.where(named & (S.timestamp_to_date(S.stamp_from_file_name("file_name")) == F.lit(day))))


def legacy_post_rows(post_rows: DataFrame, comment_day: str = "2021_10_10") -> DataFrame:
    """The landed rows that the legacy fact load reads: every submission file
    and one fixed day of comments."""
    return post_rows.where(
        ~F.col("file_name").startswith("comments_") | F.col("file_name").startswith(f"comments_{comment_day}")
    )


def load_post_fact_compat(wh: Warehouse, post_rows: DataFrame, comment_day: str = "2021_10_10") -> LoadResult:
    """The legacy fact load: every submission file plus one fixed day of
    comments, every delivered copy, keys seeded by the fact's row count."""
    staged = wh.replace(STAGING["post_fact"], conform_posts(legacy_post_rows(post_rows, comment_day), compat=True))
    seed = wh.count("post_fact") if wh.exists("post_fact") else 0
    ordered = staged.withColumn("_kind_rank", F.when(F.col("kind") == "submission", 0).otherwise(1))
    rows = dense_keys(ordered, ["_kind_rank", "stamp", "file_name"], "row_index", seed).select(
        *[c for c in POST_FACT_COLUMNS]
    )
    out = wh.replace("stg_post_keyed", rows)
    # The legacy fact keeps the day as text; the typed fact stores it as a date.
    wh.append("post_fact", out.withColumn("created_date", F.col("created_date").cast("date")))
    return LoadResult(target="post_fact", output=out, rows_after=seed + out.count())


def backfill_post_fact(wh: Warehouse, post_rows: DataFrame) -> LoadResult:
    """Load every UTC day that has post files, oldest first, one batch per day.

    All unloaded files are staged and numbered in one pass, ordering by
    stamp day first, so each day's keys continue from the previous day's
    largest key exactly as day-by-day loads would. Each day is then appended
    and its files logged before the next day starts. A run that stopped at
    any point is finished first, with the keys it had fixed, which gives the
    same rows and keys as an uninterrupted run.
    """
    return _load_posts(wh, post_rows.where(S.stamp_from_file_name("file_name").isNotNull()))


# --- authors -----------------------------------------------------------------------------


def author_rows(user_dim: DataFrame, community_dim: DataFrame) -> DataFrame:
    """Distinct tagged authors: users named by ``user_name``, communities by
    ``subreddit_name``; null ids are left out."""
    users = user_dim.where(F.col("id").isNotNull()).select(
        F.col("id").alias("author_id"),
        F.col("user_name").alias("author_name"),
        F.lit("user").alias("author_type"),
        F.col("created_date").cast("date").alias("created_date"),
    )
    communities = community_dim.where(F.col("id").isNotNull()).select(
        F.col("id").alias("author_id"),
        F.col("subreddit_name").alias("author_name"),
        F.lit("subreddit").alias("author_type"),
        F.col("created_date").cast("date").alias("created_date"),
    )
    return users.unionByName(communities).distinct()


def load_author_dimension(wh: Warehouse) -> LoadResult:
    """Rebuild ``author`` from the current user and community dimensions."""
    rows = author_rows(wh.table("user_dim"), wh.table("community_dim"))
    staged = wh.replace(STAGING["author"], rows.select(*AUTHOR_COLUMNS))
    out = wh.publish("author", staged)
    return LoadResult(target="author", output=out, rows_after=_check_count(wh, "author", wh.last_published_rows))


def author_rows_compat(user_dim: DataFrame, community_dim: DataFrame) -> DataFrame:
    """The legacy author rows: one per dimension row, users named by
    their 't5_' fullname, the day as text."""
    users = user_dim.select(
        F.col("id").alias("author_id"),
        F.col("id_name").alias("author_name"),
        F.lit("user").alias("author_type"),
        F.date_format("created_date", "yyyy-MM-dd").alias("created_date"),
    )
    communities = community_dim.select(
        F.col("id").alias("author_id"),
        F.col("subreddit_name").alias("author_name"),
        F.lit("subreddit").alias("author_type"),
        F.date_format("created_date", "yyyy-MM-dd").alias("created_date"),
    )
    return users.unionByName(communities)


def load_author_dimension_compat(wh: Warehouse) -> LoadResult:
    """The legacy author load: stage every dimension row and append it
    to ``author`` by position, on every run."""
    staged = wh.replace(STAGING["author"], author_rows_compat(wh.table("user_dim"), wh.table("community_dim")))
    wh.create_if_absent("author", AUTHOR_SCHEMA)
    # The legacy table keeps the day as text; the typed table stores a date.
    wh.append("author", staged.withColumn("created_date", F.col("created_date").cast("date")))
    return LoadResult(target="author", output=staged, rows_after=wh.count("author"))


# --- nightly run -------------------------------------------------------------------------


def nightly_warehouse_run(
    wh: Warehouse,
    user_rows: DataFrame,
    community_rows: DataFrame,
    post_rows: DataFrame,
    as_of: date | None = None,
    day: date | None = None,
) -> list[LoadResult]:
    """Run the user, community, post and author loads in dependency order.

    The first failing step raises :class:`NightlyRunError`, which holds the
    outcomes so far. Later steps do not run. A dimension that could not be
    written keeps its old rows, and a fact load that stopped is finished by
    the next one.
    """
    steps = [
        lambda: load_user_dimension(wh, user_rows, as_of),
        lambda: load_community_dimension(wh, community_rows, as_of),
        lambda: load_post_fact(wh, post_rows, day),
        lambda: load_author_dimension(wh),
    ]
    results: list[LoadResult] = []
    for step in steps:
        try:
            results.append(step())
        except Exception as error:
            raise NightlyRunError(results) from error
    return results


def outcome_rows(results: list[LoadResult]) -> list[tuple]:
    """(target, rows_after, files_loaded, rejected) per load."""
    return [(r.target, int(r.rows_after), int(r.files_loaded), int(r.rejected_count)) for r in results]


__all__ = [
    "LoadResult",
    "author_rows",
    "author_rows_compat",
    "backfill_post_fact",
    "load_author_dimension",
    "load_author_dimension_compat",
    "load_community_dimension",
    "load_community_dimension_compat",
    "load_post_fact",
    "load_post_fact_compat",
    "load_user_dimension",
    "load_user_dimension_compat",
    "nightly_warehouse_run",
    "outcome_rows",
]
