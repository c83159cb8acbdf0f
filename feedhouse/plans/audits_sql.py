"""Expected-result SQL (DuckDB dialect) for the audits in :mod:`feedhouse.plans.audits`."""

from feedhouse.operators.staging_sql import STAGED_USERS, STAMP, flag, lenient

_INT = r"'^\s*([+-]?\d+)(\.\d*)?\s*$'"

_LANDED_FILES = """
landed AS (
  SELECT file_name, 'user_rows' AS source, count(DISTINCT _c0) AS rows, count(*) AS total FROM user_rows GROUP BY file_name
  UNION ALL
  SELECT file_name, 'community_rows', count(DISTINCT _c0), count(*) FROM community_rows GROUP BY file_name
  UNION ALL
  SELECT file_name, 'post_rows', count(DISTINCT _c0), count(*) FROM post_rows GROUP BY file_name
)"""

INCREMENT_FILE_CATALOG = f"""
WITH {_LANDED_FILES}
SELECT file_name, source, split_part(file_name, '_', 1) AS feed,
  CASE WHEN source = 'user_rows' THEN 'user' WHEN source = 'community_rows' THEN 'community'
       WHEN starts_with(file_name, 'comments_') THEN 'comment' ELSE 'submission' END AS entity,
  {STAMP} AS stamp, rows, CAST(total // rows AS BIGINT) AS deliveries
FROM landed
"""

UNLOADED_INCREMENTS = f"""
WITH {_LANDED_FILES},
targeted AS (
  SELECT *, CASE source WHEN 'user_rows' THEN 'user_dim' WHEN 'community_rows' THEN 'community_dim' ELSE 'post_fact' END AS target
  FROM landed
)
SELECT file_name, target, {STAMP} AS stamp, rows FROM targeted t
WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.file_name = t.file_name AND l.target = t.target)
"""

LOAD_LOG_REPLAYS = """
WITH landed AS (
  SELECT DISTINCT file_name, 'user_dim' AS target FROM user_rows
  UNION SELECT DISTINCT file_name, 'community_dim' FROM community_rows
  UNION SELECT DISTINCT file_name, 'post_fact' FROM post_rows
)
SELECT l.file_name, l.target, count(*) AS loads, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
  bool_or(d.file_name IS NOT NULL) AS landed
FROM load_log l LEFT JOIN landed d ON d.file_name = l.file_name AND d.target = l.target
GROUP BY l.file_name, l.target HAVING count(*) > 1
"""

REDELIVERED_FILES = """
WITH per_row AS (
  SELECT 'user_rows' AS source, file_name, _c0, count(*) AS copies, count(DISTINCT u) AS versions
  FROM (SELECT file_name, _c0, u FROM user_rows u) GROUP BY file_name, _c0
  UNION ALL
  SELECT 'community_rows', file_name, _c0, count(*), count(DISTINCT c) FROM (SELECT file_name, _c0, c FROM community_rows c)
  GROUP BY file_name, _c0
  UNION ALL
  SELECT 'post_rows', file_name, _c0, count(*), count(DISTINCT p) FROM (SELECT file_name, _c0, p FROM post_rows p)
  GROUP BY file_name, _c0
)
SELECT file_name, any_value(source) AS source, max(copies) AS copies, count(*) AS rows, bool_and(versions <= 1) AS identical
FROM per_row GROUP BY file_name HAVING max(copies) > 1
"""

INCREMENT_QUALITY_REPORT = f"""
WITH u AS (SELECT DISTINCT ON (file_name, _c0) * FROM user_rows),
c AS (SELECT DISTINCT ON (file_name, _c0) * FROM community_rows),
p AS (SELECT DISTINCT ON (file_name, _c0) * FROM post_rows)
SELECT file_name, 'user_rows' AS source, count(*) AS rows,
  count(*) FILTER (WHERE id IS NULL) AS null_keys,
  count(*) FILTER (WHERE created_utc IS NULL) AS null_epochs,
  count(*) FILTER (WHERE created_utc IS NOT NULL AND NOT regexp_matches(created_utc, {_INT})) AS bad_epochs,
  count(*) FILTER (WHERE coalesce(subscribers, own_subscribers) IS NOT NULL
                   AND NOT regexp_matches(coalesce(subscribers, own_subscribers), {_INT})) AS bad_numbers,
  CAST(sum(coalesce((lower(over18) IN ('true', 'false'))::INT, 0)
     + coalesce((lower(user_is_subscriber) IN ('true', 'false'))::INT, 0)
     + coalesce((lower(user_is_contributor) IN ('true', 'false'))::INT, 0)
     + coalesce((lower(user_is_moderator) IN ('true', 'false'))::INT, 0)) AS BIGINT) AS word_flags
FROM u GROUP BY file_name
UNION ALL
SELECT file_name, 'community_rows', count(*),
  count(*) FILTER (WHERE id IS NULL),
  count(*) FILTER (WHERE created_utc IS NULL),
  count(*) FILTER (WHERE created_utc IS NOT NULL AND NOT regexp_matches(created_utc, {_INT})),
  count(*) FILTER (WHERE subscribers IS NOT NULL AND NOT regexp_matches(subscribers, {_INT})),
  CAST(sum(coalesce((lower(user_is_subscriber) IN ('true', 'false'))::INT, 0)
     + coalesce((lower(user_is_contributor) IN ('true', 'false'))::INT, 0)
     + coalesce((lower(user_is_moderator) IN ('true', 'false'))::INT, 0)) AS BIGINT)
FROM c GROUP BY file_name
UNION ALL
SELECT file_name, 'post_rows', count(*),
  count(*) FILTER (WHERE subreddit_id IS NULL),
  count(*) FILTER (WHERE created_utc IS NULL),
  count(*) FILTER (WHERE created_utc IS NOT NULL AND NOT regexp_matches(created_utc, {_INT})),
  count(*) FILTER (WHERE score IS NOT NULL AND NOT regexp_matches(score, {_INT})),
  CAST(count(*) FILTER (WHERE lower(likes) IN ('true', 'false')) AS BIGINT)
FROM p GROUP BY file_name
"""

FLAG_SPELLING_PROFILE = f"""
WITH cells AS (
  SELECT 'user_rows' AS source, 'over18' AS column_name, over18 AS raw FROM user_rows
  UNION ALL SELECT 'user_rows', 'user_is_subscriber', user_is_subscriber FROM user_rows
  UNION ALL SELECT 'user_rows', 'user_is_contributor', user_is_contributor FROM user_rows
  UNION ALL SELECT 'user_rows', 'user_is_moderator', user_is_moderator FROM user_rows
  UNION ALL SELECT 'community_rows', 'user_is_subscriber', user_is_subscriber FROM community_rows
  UNION ALL SELECT 'community_rows', 'user_is_contributor', user_is_contributor FROM community_rows
  UNION ALL SELECT 'community_rows', 'user_is_moderator', user_is_moderator FROM community_rows
  UNION ALL SELECT 'post_rows', 'likes', likes FROM post_rows
)
SELECT source, column_name, raw, count(*) AS rows, {flag('raw')} AS reads_as, {lenient('raw', 'INTEGER')} AS plain_reads_as
FROM cells GROUP BY source, column_name, raw
"""

HEADER_VARIANT_FILES = f"""
SELECT file_name, count(DISTINCT _c0) AS rows, {STAMP} AS stamp
FROM user_rows GROUP BY file_name
HAVING count(own_subscribers) > 0 AND count(subscribers) = 0
"""

DIMENSION_KEY_PROBLEMS = """
SELECT 'user_dim' AS table_name, id, count(*) AS rows, count(DISTINCT d) AS versions
FROM (SELECT id, d FROM user_dim d) GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'community_dim', id, count(*), count(DISTINCT d)
FROM (SELECT id, d FROM community_dim d) GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

POST_FACT_DAILY_SUMMARY = """
SELECT created_date,
  count(*) FILTER (WHERE parent_id = 'n/a_submissions') AS submissions,
  count(*) FILTER (WHERE parent_id IS NULL OR parent_id <> 'n/a_submissions') AS comments,
  CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score, min(seq_id) AS min_seq_id, max(seq_id) AS max_seq_id
FROM post_fact GROUP BY created_date
"""

SEQ_ID_AUDIT = """
WITH counts AS (SELECT seq_id, count(*) AS n FROM post_fact GROUP BY seq_id),
steps AS (SELECT seq_id, lag(seq_id) OVER (ORDER BY seq_id) AS prev FROM counts)
SELECT 'duplicate' AS kind, seq_id AS first_id, seq_id AS last_id, n AS count FROM counts WHERE n > 1
UNION ALL
SELECT 'gap', prev + 1, seq_id - 1, seq_id - prev - 1 FROM steps WHERE seq_id - prev > 1
"""

USER_CHANGE_SET = f"""
WITH {STAGED_USERS},
fresh AS (
  SELECT * FROM staged_users s
  WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.target = 'user_dim' AND l.file_name = s.file_name)
),
incoming AS (SELECT id, count(*) AS incoming FROM fresh GROUP BY id),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY stamp DESC NULLS LAST, file_name DESC, row_index DESC) AS r
    FROM fresh WHERE id IS NOT NULL) WHERE r = 1
),
diffs AS (
  SELECT l.id, list_filter([
    CASE WHEN bool_or(l.user_name IS DISTINCT FROM d.user_name) THEN 'user_name' END,
    CASE WHEN bool_or(l.id_name IS DISTINCT FROM d.id_name) THEN 'id_name' END,
    CASE WHEN bool_or(l.over18 IS DISTINCT FROM d.over18) THEN 'over18' END,
    CASE WHEN bool_or(l.profile_img IS DISTINCT FROM d.profile_img) THEN 'profile_img' END,
    CASE WHEN bool_or(l.subreddit_type IS DISTINCT FROM d.subreddit_type) THEN 'subreddit_type' END,
    CASE WHEN bool_or(l.subscribers IS DISTINCT FROM d.subscribers) THEN 'subscribers' END,
    CASE WHEN bool_or(l.url IS DISTINCT FROM d.url) THEN 'url' END,
    CASE WHEN bool_or(l.user_is_contributor IS DISTINCT FROM d.user_is_contributor) THEN 'user_is_contributor' END,
    CASE WHEN bool_or(l.user_is_moderator IS DISTINCT FROM d.user_is_moderator) THEN 'user_is_moderator' END,
    CASE WHEN bool_or(l.user_is_subscriber IS DISTINCT FROM d.user_is_subscriber) THEN 'user_is_subscriber' END,
    CASE WHEN bool_or(l.created_date IS DISTINCT FROM d.created_date) THEN 'created_date' END
  ], lambda x: x IS NOT NULL) AS changed
  FROM latest l JOIN user_dim d ON d.id = l.id GROUP BY l.id
)
SELECT i.id, CASE WHEN i.id IS NULL THEN 'reject' WHEN d.id IS NOT NULL THEN 'update' ELSE 'insert' END AS action,
  coalesce(d.changed, []::VARCHAR[]) AS changed, i.incoming
FROM incoming i LEFT JOIN diffs d ON d.id = i.id
"""

DUPLICATE_LISTING_PAGES = """
SELECT min(page_id) AS first_page_id, arg_min(entity, page_id) AS entity, count(*) AS pages,
  list_sort(list(page_id)) AS page_ids, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM listing_pages WHERE status = 200 GROUP BY body HAVING count(*) >= 2
"""
