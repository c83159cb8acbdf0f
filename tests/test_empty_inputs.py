"""Reports and loads accept empty inputs and return empty (or zero) results."""

from __future__ import annotations

import pytest
from feedhouse.operators.staging import stage_posts
from feedhouse.plans import reports
from feedhouse.sources.tables import read_table

POST_REPORTS = [
    "posts_by_community_day", "top_communities_daily", "author_activity", "daily_active_authors",
    "approx_distinct_authors_daily", "comments_per_submission", "top_submissions_per_community",
    "submission_score_trajectory", "title_word_counts", "link_domain_counts",
    "flair_usage", "hourly_activity_profile", "late_post_rows", "score_percentiles",
    "approx_score_quantiles", "stratified_post_sample", "author_sessions", "approx_top_authors",
]


@pytest.fixture(scope="module")
def empty_posts(spark, odd):
    return stage_posts(read_table(spark, odd, "post_rows").limit(0))


@pytest.mark.parametrize("name", POST_REPORTS)
def test_post_reports_on_no_rows(empty_posts, name):
    assert getattr(reports, name)(empty_posts).count() == 0
