"""Runnable jobs: each takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that write (staging tables, loads, exports, landed increments,
streams) work in a fresh folder and catalog database under the session's
shared checkpoint folder, seeded with copies of the input warehouse tables,
and return what they wrote read back from storage.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import session as fs
from feedhouse.operators import graph, history
from feedhouse.operators.staging import stage_communities, stage_posts, stage_users
from feedhouse.plans import audiences, audits, fact_batches, forecasts, loads, pages, reports, threads
from feedhouse.schemas import (
    COMMUNITY_ATTRIBUTES,
    COMMUNITY_LANDING_COLUMNS,
    USER_ATTRIBUTES,
    USER_DIM_COLUMNS,
    USER_DIM_SCHEMA,
    USER_LANDING_COLUMNS,
)
from feedhouse.sources import increments, keyed_json, listings
from feedhouse.sources.tables import landing_tables, read_table
from feedhouse.sources.warehouse import StoredWarehouse, Warehouse

WAREHOUSE_TABLES = ("user_dim", "community_dim", "post_fact", "load_log")

# Run date and fact day of the landed window the jobs are run for.
RUN_DATE = date(2021, 10, 31)
FACT_DAY = date(2021, 10, 10)


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return stage_posts(read_table(spark, root, "post_rows"))


def _communities(spark: SparkSession, root: str) -> DataFrame:
    return stage_communities(read_table(spark, root, "community_rows"))


def _users(spark: SparkSession, root: str) -> DataFrame:
    return stage_users(read_table(spark, root, "user_rows"))


def new_warehouse(spark: SparkSession, root: str, name: str, tables=WAREHOUSE_TABLES) -> Warehouse:
    """A fresh warehouse for one run, seeded with copies of ``tables``."""
    folder = fs.run_folder(spark, name)
    wh = Warehouse(spark, folder, fs.run_database(name))
    for t in tables:
        wh.replace(t, read_table(spark, root, t))
    return wh


# --- staging -----------------------------------------------------------------------------


def stage_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed user staging rows, written as the staging table."""
    wh = new_warehouse(spark, root, "stage_users", tables=())
    return wh.replace("stg_user", _users(spark, root))


def stage_communities_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed community staging rows, written as the staging table."""
    wh = new_warehouse(spark, root, "stage_communities", tables=())
    return wh.replace("stg_community", _communities(spark, root))


def stage_posts_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed post staging rows, written as the staging table."""
    wh = new_warehouse(spark, root, "stage_posts", tables=())
    return wh.replace("stg_post", _posts(spark, root))


# --- loads -------------------------------------------------------------------------------


def load_user_dimension(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """Merge unloaded user increments into ``user_dim``."""
    wh = new_warehouse(spark, root, "load_user_dimension", tables=("user_dim", "load_log"))
    return loads.load_user_dimension(wh, read_table(spark, root, "user_rows"), as_of).output


def load_user_dimension_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rows without an id that a user load rejects, kept in a table of their own."""
    wh = new_warehouse(spark, root, "load_user_dimension_rejects", tables=("load_log",))
    wh.create_if_absent("user_dim", USER_DIM_SCHEMA)
    return loads.load_user_dimension(wh, read_table(spark, root, "user_rows"), RUN_DATE).rejected.drop("id")


def load_user_dimension_compat(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """The legacy user merge over every landed row (copies included, load log ignored);
    ``user_dim`` is overwritten with its text-typed result.
    """
    wh = new_warehouse(spark, root, "load_user_dimension_compat", tables=("user_dim",))
    return loads.load_user_dimension_compat(wh, read_table(spark, root, "user_rows"), as_of).output


def load_community_dimension(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """Merge unloaded community increments (both feeds) into ``community_dim``."""
    wh = new_warehouse(spark, root, "load_community_dimension", tables=("community_dim", "load_log"))
    return loads.load_community_dimension(wh, read_table(spark, root, "community_rows"), as_of).output


def load_community_dimension_compat(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """The legacy community merge, which reads only new-feed files."""
    wh = new_warehouse(spark, root, "load_community_dimension_compat", tables=("community_dim",))
    return loads.load_community_dimension_compat(wh, read_table(spark, root, "community_rows"), as_of).output


def load_post_fact(spark: SparkSession, root: str, day: date = FACT_DAY) -> DataFrame:
    """Append one UTC day's unloaded submission and comment files to ``post_fact``."""
    wh = new_warehouse(spark, root, "load_post_fact", tables=("post_fact", "load_log"))
    return loads.load_post_fact(wh, read_table(spark, root, "post_rows"), day).output


def load_post_fact_compat(spark: SparkSession, root: str) -> DataFrame:
    """The legacy fact load: every submission file plus one fixed day of comments, every
    delivered copy, keys seeded by the fact's row count.
    """
    wh = new_warehouse(spark, root, "load_post_fact_compat", tables=("post_fact",))
    return loads.load_post_fact_compat(wh, read_table(spark, root, "post_rows")).output


def backfill_post_fact(spark: SparkSession, root: str) -> DataFrame:
    """Load every UTC day that has post files, oldest first, one batch per day."""
    wh = new_warehouse(spark, root, "backfill_post_fact", tables=("post_fact", "load_log"))
    return loads.backfill_post_fact(wh, read_table(spark, root, "post_rows")).output


def reload_post_fact_day(spark: SparkSession, root: str, day: date = date(2021, 10, 4)) -> DataFrame:
    """The fact after one day's batch, loaded from the files that had landed by then, is
    replaced with all of the day's files."""
    wh = StoredWarehouse(spark, fs.run_folder(spark, "reload_post_fact_day"), "social")
    for table in ("post_fact", "load_log"):
        wh.replace(table, read_table(spark, root, table))
    posts = read_table(spark, root, "post_rows")
    fact_batches.reload_day(wh, posts.join(wh.logged_files("post_fact"), "file_name", "left_semi"), day)
    return fact_batches.reload_day(wh, posts, day)


def warehouse_from_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Activity per community and day in fetched listing pages, after these have gone
    through landing, both dimensions and the post fact."""
    wh = new_warehouse(spark, root, "warehouse_from_listing_pages", tables=("user_dim", "community_dim", "post_fact"))
    facts = pages.load_pages(wh, read_table(spark, root, "listing_pages"), f"{wh.root}/landed", RUN_DATE)
    return pages.community_activity(facts, wh.table("user_dim"), wh.table("community_dim"))


def load_author_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild ``author`` from the current user and community dimensions."""
    wh = new_warehouse(spark, root, "load_author_dimension", tables=("user_dim", "community_dim"))
    return loads.load_author_dimension(wh).output


def load_author_dimension_compat(spark: SparkSession, root: str) -> DataFrame:
    """The legacy author load: stage every dimension row and append it to ``author`` by position,
    on every run.
    """
    wh = new_warehouse(spark, root, "load_author_dimension_compat", tables=("user_dim", "community_dim"))
    return loads.load_author_dimension_compat(wh).output


def nightly_warehouse_run(
    spark: SparkSession, root: str, as_of: date = RUN_DATE, day: date = FACT_DAY
) -> DataFrame:
    """Run the user, community, post and author loads in dependency order."""
    wh = new_warehouse(spark, root, "nightly_warehouse_run")
    results = loads.nightly_warehouse_run(
        wh,
        read_table(spark, root, "user_rows"),
        read_table(spark, root, "community_rows"),
        read_table(spark, root, "post_rows"),
        as_of,
        day,
    )
    return spark.createDataFrame(
        loads.outcome_rows(results), "target string, rows_after bigint, files_loaded bigint, rejected bigint"
    )


# --- exports and landing -----------------------------------------------------------------


def _export(spark: SparkSession, root: str, table: str, columns: list[str], name: str) -> DataFrame:
    path = fs.run_folder(spark, name)
    docs = keyed_json.last_row_per_id(read_table(spark, root, table), columns)
    keyed_json.write_keyed_json(docs, path)
    return keyed_json.read_keyed_json(spark, path)


def export_users_keyed_json(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed row of each user id as keyed JSON text, written and read back."""
    return _export(spark, root, "user_rows", USER_LANDING_COLUMNS, "export_users_keyed_json")


def export_communities_keyed_json(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed row of each community id as keyed JSON text, written and read back."""
    return _export(spark, root, "community_rows", COMMUNITY_LANDING_COLUMNS, "export_communities_keyed_json")


def _land(spark: SparkSession, root: str, entity: str, name: str) -> DataFrame:
    folder = fs.run_folder(spark, name)
    fetched = read_table(spark, root, "listing_pages")
    listings.quarantine_pages(fetched.where(F.col("entity") == entity)).write.parquet(f"{folder}/quarantine")
    landing_entity = "post" if entity in ("submission", "comment") else entity
    increments.write_increments(listings.flatten(fetched, entity), f"{folder}/increments", landing_entity)
    landed = increments.read_written_increments(spark, f"{folder}/increments", landing_entity)
    cols = [c for c in landed.columns if c not in ("file_name", "_c0", "own_subscribers")]
    return landed.select("file_name", F.col("_c0").cast("bigint").alias("row_index"), *cols)


def land_user_listings(spark: SparkSession, root: str) -> DataFrame:
    """User listing pages landed as CSV increments (one per page) and read back."""
    return _land(spark, root, "user", "land_user_listings")


def land_community_listings(spark: SparkSession, root: str) -> DataFrame:
    """Community listing pages landed as CSV increments (one per page) and read back."""
    return _land(spark, root, "community", "land_community_listings")


def land_submission_listings(spark: SparkSession, root: str) -> DataFrame:
    """Submission listing pages landed as post increments and read back."""
    return _land(spark, root, "submission", "land_submission_listings")


def land_comment_listings(spark: SparkSession, root: str) -> DataFrame:
    """Comment listing pages landed as post increments (title text 'null') and read back."""
    return _land(spark, root, "comment", "land_comment_listings")


def quarantine_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages that cannot be flattened, with the reason; bodies unchanged."""
    folder = fs.run_folder(spark, "quarantine_listing_pages")
    listings.quarantine_pages(read_table(spark, root, "listing_pages")).write.parquet(folder)
    return spark.read.parquet(folder)


def listing_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and record field: records of the entity, records having the field and records
    where it is JSON null.
    """
    return listings.field_drift(read_table(spark, root, "listing_pages"))


def duplicate_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 bodies fetched more than once."""
    return listings.duplicate_pages(read_table(spark, root, "listing_pages"))


# --- reports -----------------------------------------------------------------------------


def posts_by_community_day(spark: SparkSession, root: str) -> DataFrame:
    """Submissions, comments, score and distinct real authors per community and creation day.
    Every staged row is one observation.
    """
    return reports.posts_by_community_day(_posts(spark, root))


def top_communities_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ``top`` communities by total score for each creation day."""
    return reports.top_communities_daily(_posts(spark, root))


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per real author: posts by kind, score, first and last day, active days and communities
    reached.
    """
    return reports.author_activity(_posts(spark, root))


def daily_active_authors(spark: SparkSession, root: str) -> DataFrame:
    """Posts, exact distinct real authors and '[deleted]' rows per creation day."""
    return reports.daily_active_authors(_posts(spark, root))


def comments_per_submission(spark: SparkSession, root: str) -> DataFrame:
    """Per submission URL: observations, landed comments on it, top-level comments and distinct
    commenters. Both sides are aggregated by URL before they are joined.
    """
    return reports.comments_per_submission(_posts(spark, root))


def top_submissions_per_community(spark: SparkSession, root: str) -> DataFrame:
    """Each community's ``top`` submissions by best observed score."""
    return reports.top_submissions_per_community(_posts(spark, root))


def community_subscriber_series(spark: SparkSession, root: str) -> DataFrame:
    """Per community and UTC stamp day: the day's last subscriber count, observations, low and
    high.
    """
    return reports.community_subscriber_series(_communities(spark, root))


def community_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ``top`` communities by subscriber growth between their first and last observation."""
    return reports.community_growth_ranking(_communities(spark, root))


def popular_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Best position per community and day in the popular community feed, the files it appeared
    in and the day's number of popular files.
    """
    return reports.popular_rank_history(read_table(spark, root, "community_rows"))


def feed_overlap_users(spark: SparkSession, root: str) -> DataFrame:
    """Users seen in both the popular and the new user feed on one UTC day."""
    return reports.feed_overlap_users(read_table(spark, root, "user_rows"))


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Posts per community and UTC hour of day, with each hour's share."""
    return reports.hourly_activity_profile(_posts(spark, root))


def author_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Split each real author's posts into sessions."""
    return reports.author_sessions(_posts(spark, root))


def title_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences and titles per lower-cased word of submission titles."""
    return reports.title_word_counts(_posts(spark, root))


def link_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Submission rows, distinct URLs and communities per lower-cased link host."""
    return reports.link_domain_counts(_posts(spark, root))


def flair_usage(spark: SparkSession, root: str) -> DataFrame:
    """Posts and distinct real authors per community and exact flair text."""
    return reports.flair_usage(_posts(spark, root))


def submission_score_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Per submission URL: observations, first and last stamp and score in arrival order, best
    score and the feeds it was seen in.
    """
    return reports.submission_score_trajectory(_posts(spark, root))


def account_age_at_post(spark: SparkSession, root: str) -> DataFrame:
    """Posts by the author's account age on the posting day."""
    return reports.account_age_at_post(_posts(spark, root), read_table(spark, root, "user_dim"))


def new_community_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Communities first seen in the new-communities feed and absent from the dimension, with
    their first sighting and post count.
    """
    return reports.new_community_discovery(
        read_table(spark, root, "community_rows"), read_table(spark, root, "community_dim"), _posts(spark, root)
    )


def community_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Communities, subscribers and never-updated communities per type."""
    return reports.community_type_mix(read_table(spark, root, "community_dim"))


def score_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank score percentiles per community."""
    return reports.score_percentiles(_posts(spark, root))


def approx_distinct_authors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct real authors per creation day estimated with an HLL sketch."""
    return reports.approx_distinct_authors_daily(_posts(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Score percentiles per community from a KLL sketch."""
    return reports.approx_score_quantiles(_posts(spark, root))


def approx_top_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors writing at least ``threshold`` of all posts."""
    return reports.approx_top_authors(_posts(spark, root))


def reply_thread_depth(spark: SparkSession, root: str) -> DataFrame:
    """Comments, unanswered parents and greatest reply depth of each comment thread."""
    return reports.reply_thread_depth(read_table(spark, root, "comment_rows"))


def community_activity_forecast(spark: SparkSession, root: str, cutoff: date = date(2021, 10, 24)) -> DataFrame:
    """Each community's expected posts for a week, beside those that came."""
    return forecasts.community_activity_forecast(_posts(spark, root), cutoff)


def comment_thread_view(spark: SparkSession, root: str) -> DataFrame:
    """Every comment with its place in its thread, answers below what they answer."""
    return threads.comment_thread_view(read_table(spark, root, "comment_rows"))


def stratified_post_sample(spark: SparkSession, root: str) -> DataFrame:
    """Exactly ``max(1, ceil(fraction * n))`` rows of each community, uniformly."""
    return reports.stratified_post_sample(_posts(spark, root))


def late_post_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows created more than ``late_hours`` before their file's stamp ('late') or after it
    ('ahead').
    """
    return reports.late_post_rows(_posts(spark, root))


def user_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids landed under several names and names landed under several ids."""
    return reports.user_identity_conflicts(_users(spark, root))


def orphan_post_communities(spark: SparkSession, root: str) -> DataFrame:
    """Community ids that posts name but neither the dimension nor any community increment knows.
    Posts are aggregated per id before the anti join.
    """
    return reports.orphan_post_communities(
        _posts(spark, root), read_table(spark, root, "community_dim"), read_table(spark, root, "community_rows")
    )


def orphan_post_authors(spark: SparkSession, root: str) -> DataFrame:
    """Real post authors matching no user dimension name and no landed user name (without its
    two-character prefix).
    """
    return reports.orphan_post_authors(
        _posts(spark, root), read_table(spark, root, "user_dim"), read_table(spark, root, "user_rows")
    )


def post_fact_star_view(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with its community and author dimension attributes."""
    return reports.post_fact_star_view(
        read_table(spark, root, "post_fact"),
        read_table(spark, root, "community_dim"),
        read_table(spark, root, "user_dim"),
    )


def fact_author_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per fact day, how many authored rows resolve to a user by user name and by fullname."""
    return reports.fact_author_coverage(read_table(spark, root, "post_fact"), read_table(spark, root, "user_dim"))


def author_dimension_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with the rows of the author dimension that bear its author's name."""
    authors = loads.author_rows(read_table(spark, root, "user_dim"), read_table(spark, root, "community_dim"))
    return audiences.author_dimension_star_join(read_table(spark, root, "post_fact"), authors)


def activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Posts, score and authors with all subtotals by place and period."""
    return audiences.activity_rollup(read_table(spark, root, "post_fact"), read_table(spark, root, "community_dim"))


def posts_with_community_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each landed post with its community's name, type and size when it was written."""
    return audiences.posts_with_community_as_of(_posts(spark, root), _communities(spark, root), read_table(spark, root, "community_dim"))


def community_hourly_counts_window(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per community, and what a stream with a watermark of a day drops."""
    return audiences.community_hourly_counts_window(_posts(spark, root))


def community_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten communities for each author that share audience with those they post in."""
    return audiences.community_recommendations(_posts(spark, root))


def author_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's new authors who post again in later weeks."""
    return audiences.author_retention_cohorts(_posts(spark, root))


def author_reply_network(spark: SparkSession, root: str) -> DataFrame:
    """Who answers whom in comment threads."""
    return audiences.author_reply_network(read_table(spark, root, "comment_rows"))


# --- graph -------------------------------------------------------------------------------


def community_author_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs a < b of communities sharing at least ``min_shared`` authors, with shared, union
    size and exact Jaccard similarity.
    """
    return graph.author_overlap(_posts(spark, root))


def similar_communities_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of communities (each with at least ``min_authors`` authors) whose Jaccard
    similarity is at least ``threshold``.
    """
    return graph.similar_pairs_estimate(_posts(spark, root))


def community_components(spark: SparkSession, root: str) -> DataFrame:
    """Label every community that shares authors with another with the least id in its
    component.
    """
    communities, edges = graph.shared_author_graph(_posts(spark, root))
    labels = graph.connected_components(edges)
    # Communities are numbered in the order of their ids, so the least number has the least id.
    least = communities.select(F.col("set").alias("label"), F.col("subreddit_id").alias("component"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).join(least, "label")
    return labels.join(sizes, "label").join(communities, labels["node"] == communities["set"]).select("subreddit_id", "component", "size")


def community_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank over an undirected weighted edge list (a, b, w)."""
    communities, edges = graph.shared_author_graph(_posts(spark, root))
    ranks = graph.pagerank(edges).withColumnRenamed("subreddit_id", "set")
    return ranks.join(communities, "set").select("subreddit_id", "rank", "degree")


# --- audits ------------------------------------------------------------------------------


def seq_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated surrogate keys and runs of missing keys."""
    return audits.seq_id_audit(read_table(spark, root, "post_fact"))


def load_log_replays(spark: SparkSession, root: str) -> DataFrame:
    """Files loaded into the same target more than once, and whether they are still in that
    target's landing table.
    """
    return audits.load_log_replays(read_table(spark, root, "load_log"), landing_tables(spark, root))


def post_fact_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day of the fact: rows by kind, total score and key range."""
    return audits.post_fact_daily_summary(read_table(spark, root, "post_fact"))


def increment_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file (distinct rows only): missing keys and times, unreadable times and
    numbers, and word-spelled flag cells.
    """
    return audits.increment_quality_report(landing_tables(spark, root))


def flag_spelling_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every raw spelling of every flag column with its lenient and integer-only readings. One
    pass per table: flag cells are exploded to (column, raw) pairs and counted with map-side
    combining.
    """
    return audits.flag_spelling_profile(landing_tables(spark, root))


def header_variant_files(spark: SparkSession, root: str) -> DataFrame:
    """User files written with ``own_subscribers`` in place of ``subscribers``."""
    return audits.header_variant_files(read_table(spark, root, "user_rows"))


def dimension_key_problems(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated dimension ids, with their rows and distinct versions."""
    return audits.dimension_key_problems(
        {"user_dim": read_table(spark, root, "user_dim"), "community_dim": read_table(spark, root, "community_dim")}
    )


def increment_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with source, feed, entity, parsed stamp, distinct rows and how many
    times it was delivered.
    """
    return audits.increment_file_catalog(landing_tables(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Files some of whose rows were landed more than once, with the most copies of one row and
    whether every copy is identical.
    """
    return audits.redelivered_files(landing_tables(spark, root))


def unloaded_increments(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with no load-log row for their own target: the next run's work queue."""
    return audits.unloaded_increments(landing_tables(spark, root), read_table(spark, root, "load_log"))


def user_change_set(spark: SparkSession, root: str) -> DataFrame:
    """What the next user load does to each incoming id: insert, update (with the columns that
    change) or reject (null ids).
    """
    logged = read_table(spark, root, "load_log").where(F.col("target") == "user_dim").select("file_name")
    fresh = read_table(spark, root, "user_rows").join(logged, "file_name", "left_anti")
    return audits.user_change_set(stage_users(fresh), read_table(spark, root, "user_dim"))


# --- history -----------------------------------------------------------------------------


def _history(spark: SparkSession, staged: DataFrame, tracked: list[str], name: str) -> DataFrame:
    folder = fs.run_folder(spark, name)
    history.attribute_history(staged, tracked).write.parquet(folder)
    return spark.read.parquet(folder)


def user_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of user attributes from every landed increment, written and read back."""
    return _history(spark, _users(spark, root), USER_ATTRIBUTES, "user_history_scd2")


def community_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of community attributes from every landed increment, written and read back."""
    return _history(spark, _communities(spark, root), COMMUNITY_ATTRIBUTES, "community_history_scd2")


def users_as_of(
    spark: SparkSession, root: str, at: datetime = datetime(2021, 10, 15, tzinfo=timezone.utc)
) -> DataFrame:
    """The dimension after merging the increments stamped at or before ``at``."""
    return history.dimension_as_of(read_table(spark, root, "user_dim"), _users(spark, root), at, USER_DIM_COLUMNS)

