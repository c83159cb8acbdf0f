"""Physical plans stay JVM-side and prune what they read."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.sources.tables import read_table

READ_ONLY_JOBS = [
    "posts_by_community_day", "top_communities_daily", "author_activity", "daily_active_authors",
    "comments_per_submission", "top_submissions_per_community", "community_subscriber_series",
    "community_growth_ranking", "popular_rank_history", "feed_overlap_users", "hourly_activity_profile",
    "author_sessions", "title_word_counts", "link_domain_counts", "flair_usage", "submission_score_trajectory",
    "account_age_at_post", "new_community_discovery", "community_type_mix", "score_percentiles",
    "approx_distinct_authors_daily", "approx_score_quantiles", "reply_thread_depth", "stratified_post_sample",
    "late_post_rows", "user_identity_conflicts", "orphan_post_communities", "orphan_post_authors",
    "post_fact_star_view", "seq_id_audit", "load_log_replays", "post_fact_daily_summary",
    "increment_quality_report", "flag_spelling_profile", "header_variant_files", "dimension_key_problems",
    "increment_file_catalog", "redelivered_files", "unloaded_increments", "user_change_set", "users_as_of",
    "listing_field_drift", "duplicate_listing_pages", "community_author_overlap", "similar_communities_estimate",
    "fact_author_coverage",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, tiny, name):
    text = plan(getattr(jobs, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, tiny):
    text = jobs.posts_by_community_day(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "post_text" not in text and "post_url" not in text and "author_flair_text" not in text


def test_day_filter_reaches_the_scan(spark, tiny):
    rows = read_table(spark, tiny, "post_rows").where(F.col("file_name").startswith("comments_"))
    assert "PushedFilters: [IsNotNull(file_name), StringStartsWith(file_name,comments_)]" in plan(rows)


def test_distinct_rows_never_shuffles_full_rows(spark, odd):
    from feedhouse.operators.staging import distinct_rows

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(distinct_rows(read_table(spark, odd, "post_rows")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_distinct_rows_falls_back_above_the_limit(spark, odd):
    from feedhouse.operators.staging import distinct_rows

    rows = read_table(spark, odd, "post_rows")
    fallback = distinct_rows(rows, broadcast_limit=0)
    assert "BroadcastHashJoin" not in plan(fallback)
    assert fallback.count() == distinct_rows(rows).count() == rows.dropDuplicates(["file_name", "_c0"]).count()
