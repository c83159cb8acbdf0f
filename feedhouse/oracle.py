"""Expected-result SQL statements by job name.

Each statement is DuckDB SQL over the input tables registered as views
under their table names, stating the rows the job of that name returns.
They are tests of the DataFrame jobs, kept beside the code they check.
"""

from feedhouse.operators import history_sql
from feedhouse.plans import audiences_sql, audits_sql, loads_sql, reports_sql

ORACLE_SQL: dict[str, str] = {
    "stage_users": loads_sql.STAGE_USERS,
    "stage_communities": loads_sql.STAGE_COMMUNITIES,
    "stage_posts": loads_sql.STAGE_POSTS,
    "load_user_dimension": loads_sql.LOAD_USER_DIMENSION,
    "load_user_dimension_compat": loads_sql.LOAD_USER_DIMENSION_COMPAT,
    "load_community_dimension": loads_sql.LOAD_COMMUNITY_DIMENSION,
    "load_community_dimension_compat": loads_sql.LOAD_COMMUNITY_DIMENSION_COMPAT,
    "load_post_fact": loads_sql.LOAD_POST_FACT,
    "load_post_fact_compat": loads_sql.LOAD_POST_FACT_COMPAT,
    "backfill_post_fact": loads_sql.BACKFILL_POST_FACT,
    "reload_post_fact_day": loads_sql.RELOAD_POST_FACT_DAY,
    "load_author_dimension": loads_sql.LOAD_AUTHOR_DIMENSION,
    "load_author_dimension_compat": loads_sql.LOAD_AUTHOR_DIMENSION_COMPAT,
    "users_as_of": loads_sql.USERS_AS_OF,
    "posts_by_community_day": reports_sql.POSTS_BY_COMMUNITY_DAY,
    "top_communities_daily": reports_sql.TOP_COMMUNITIES_DAILY,
    "author_activity": reports_sql.AUTHOR_ACTIVITY,
    "daily_active_authors": reports_sql.DAILY_ACTIVE_AUTHORS,
    "comments_per_submission": reports_sql.COMMENTS_PER_SUBMISSION,
    "top_submissions_per_community": reports_sql.TOP_SUBMISSIONS_PER_COMMUNITY,
    "submission_score_trajectory": reports_sql.SUBMISSION_SCORE_TRAJECTORY,
    "link_domain_counts": reports_sql.LINK_DOMAIN_COUNTS,
    "flair_usage": reports_sql.FLAIR_USAGE,
    "hourly_activity_profile": reports_sql.HOURLY_ACTIVITY_PROFILE,
    "author_sessions": reports_sql.AUTHOR_SESSIONS,
    "account_age_at_post": reports_sql.ACCOUNT_AGE_AT_POST,
    "new_community_discovery": reports_sql.NEW_COMMUNITY_DISCOVERY,
    "community_type_mix": reports_sql.COMMUNITY_TYPE_MIX,
    "score_percentiles": reports_sql.SCORE_PERCENTILES,
    "community_author_overlap": reports_sql.COMMUNITY_AUTHOR_OVERLAP,
    "late_post_rows": reports_sql.LATE_POST_ROWS,
    "user_identity_conflicts": reports_sql.USER_IDENTITY_CONFLICTS,
    "orphan_post_communities": reports_sql.ORPHAN_POST_COMMUNITIES,
    "orphan_post_authors": reports_sql.ORPHAN_POST_AUTHORS,
    "post_fact_star_view": reports_sql.POST_FACT_STAR_VIEW,
    "fact_author_coverage": reports_sql.FACT_AUTHOR_COVERAGE,
    "community_subscriber_series": reports_sql.COMMUNITY_SUBSCRIBER_SERIES,
    "community_growth_ranking": reports_sql.COMMUNITY_GROWTH_RANKING,
    "popular_rank_history": reports_sql.POPULAR_RANK_HISTORY,
    "feed_overlap_users": reports_sql.FEED_OVERLAP_USERS,
    "increment_file_catalog": audits_sql.INCREMENT_FILE_CATALOG,
    "unloaded_increments": audits_sql.UNLOADED_INCREMENTS,
    "load_log_replays": audits_sql.LOAD_LOG_REPLAYS,
    "redelivered_files": audits_sql.REDELIVERED_FILES,
    "increment_quality_report": audits_sql.INCREMENT_QUALITY_REPORT,
    "flag_spelling_profile": audits_sql.FLAG_SPELLING_PROFILE,
    "header_variant_files": audits_sql.HEADER_VARIANT_FILES,
    "dimension_key_problems": audits_sql.DIMENSION_KEY_PROBLEMS,
    "post_fact_daily_summary": audits_sql.POST_FACT_DAILY_SUMMARY,
    "seq_id_audit": audits_sql.SEQ_ID_AUDIT,
    "user_change_set": audits_sql.USER_CHANGE_SET,
    "duplicate_listing_pages": audits_sql.DUPLICATE_LISTING_PAGES,
    "user_history_scd2": history_sql.USER_HISTORY_SCD2,
    "community_history_scd2": history_sql.COMMUNITY_HISTORY_SCD2,
    "posts_with_community_as_of": audiences_sql.POSTS_WITH_COMMUNITY_AS_OF,
    "community_hourly_counts_window": audiences_sql.COMMUNITY_HOURLY_COUNTS_WINDOW,
    "community_recommendations": audiences_sql.COMMUNITY_RECOMMENDATIONS,
    "author_retention_cohorts": audiences_sql.AUTHOR_RETENTION_COHORTS,
    "author_reply_network": audiences_sql.AUTHOR_REPLY_NETWORK,
    "author_dimension_star_join": audiences_sql.AUTHOR_DIMENSION_STAR_JOIN,
    "load_user_dimension_rejects": audiences_sql.LOAD_USER_DIMENSION_REJECTS,
    "activity_rollup": audiences_sql.ACTIVITY_ROLLUP,
}
