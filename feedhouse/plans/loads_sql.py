"""Expected-result SQL (DuckDB dialect) for the staging tables and loads in
:mod:`feedhouse.plans.loads`, over the input tables as they are before the
load (the SQL states the rows a load produces; it does not write)."""

from feedhouse.operators.staging_sql import (
    STAGED_COMMUNITIES,
    STAGED_POSTS,
    STAGED_USERS,
    STAMP,
    day_of,
    epoch,
    lenient,
)

STAGE_USERS = f"WITH {STAGED_USERS} SELECT * FROM staged_users"
STAGE_COMMUNITIES = f"WITH {STAGED_COMMUNITIES} SELECT * FROM staged_communities"
STAGE_POSTS = f"WITH {STAGED_POSTS} SELECT * FROM staged_posts"

_USER_ATTRS = (
    "user_name, id_name, over18, profile_img, subreddit_type, subscribers, url, "
    "user_is_contributor, user_is_moderator, user_is_subscriber, created_date"
)
_COMMUNITY_ATTRS = (
    "id_name, subreddit_name, subreddit_type, description, subscribers, url, "
    "user_is_contributor, user_is_moderator, user_is_subscriber, title, created_date"
)


def _merge(staged: str, relation: str, dim: str, attrs: str, target: str, stamp_filter: str, as_of: str) -> str:
    return f"""
WITH {staged},
fresh AS (
  SELECT * FROM {relation} s WHERE {stamp_filter}
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY stamp DESC NULLS LAST, file_name DESC, row_index DESC) AS r
    FROM fresh WHERE id IS NOT NULL) WHERE r = 1
)
SELECT id, {attrs},
  CASE WHEN id IN (SELECT id FROM {dim} WHERE id IS NOT NULL) THEN DATE '{as_of}' END AS updated_date
FROM latest
UNION ALL
SELECT id, {attrs}, updated_date FROM {dim} d WHERE d.id IS NULL OR d.id NOT IN (SELECT id FROM latest)
"""


_NOT_LOGGED = "NOT EXISTS (SELECT 1 FROM load_log l WHERE l.target = '{t}' AND l.file_name = s.file_name)"

LOAD_USER_DIMENSION = _merge(
    STAGED_USERS, "staged_users", "user_dim", _USER_ATTRS, "user_dim", _NOT_LOGGED.format(t="user_dim"), "2021-10-31"
)
LOAD_COMMUNITY_DIMENSION = _merge(
    STAGED_COMMUNITIES,
    "staged_communities",
    "community_dim",
    _COMMUNITY_ATTRS,
    "community_dim",
    _NOT_LOGGED.format(t="community_dim"),
    "2021-10-31",
)
USERS_AS_OF = _merge(
    STAGED_USERS, "staged_users", "user_dim", _USER_ATTRS, "user_dim", "stamp <= TIMESTAMP '2021-10-15 00:00:00'",
    "2021-10-15",
)


def _compat_merge(relation: str, dim: str, attrs: str) -> str:
    nulls = ", ".join(f"NULL AS {a.strip()}" for a in attrs.split(","))
    return f"""
SELECT DISTINCT id, {attrs}, '2021-10-31' AS updated_date FROM {relation}
WHERE id IN (SELECT id FROM {dim} WHERE id IS NOT NULL)
UNION ALL
SELECT id, {attrs}, NULL AS updated_date FROM {relation}
WHERE id IS NULL OR id NOT IN (SELECT id FROM {dim} WHERE id IS NOT NULL)
UNION ALL
SELECT NULL AS id, {nulls}, NULL AS updated_date FROM {dim} WHERE id IS NULL
"""


LOAD_USER_DIMENSION_COMPAT = f"""
WITH compat AS (
  SELECT id, substr(user_name, 3) AS user_name, name AS id_name,
    {lenient('over18', 'INTEGER')} AS over18, profile_img, subreddit_type,
    coalesce(subscribers, own_subscribers) AS subscribers, url,
    {lenient('user_is_contributor', 'INTEGER')} AS user_is_contributor,
    {lenient('user_is_moderator', 'INTEGER')} AS user_is_moderator,
    {lenient('user_is_subscriber', 'INTEGER')} AS user_is_subscriber,
    strftime({day_of(epoch('created_utc'))}, '%Y-%m-%d') AS created_date
  FROM user_rows
)
{_compat_merge('compat', 'user_dim', _USER_ATTRS)}
"""

LOAD_COMMUNITY_DIMENSION_COMPAT = f"""
WITH compat AS (
  SELECT id, name AS id_name, subreddit_name, subreddit_type, description, subscribers, url,
    {lenient('user_is_contributor', 'INTEGER')} AS user_is_contributor,
    {lenient('user_is_moderator', 'INTEGER')} AS user_is_moderator,
    {lenient('user_is_subscriber', 'INTEGER')} AS user_is_subscriber,
    title,
    strftime({day_of(epoch('created_utc'))}, '%Y-%m-%d') AS created_date
  FROM community_rows WHERE starts_with(file_name, 'new_subreddits')
)
{_compat_merge('compat', 'community_dim', _COMMUNITY_ATTRS)}
"""

_FACT_COLUMNS = (
    "author, author_flair_text, post_text, likes, subreddit, subreddit_id, parent_id, created_date, score, post_url"
)

LOAD_POST_FACT = f"""
WITH {STAGED_POSTS},
fresh AS (
  SELECT * FROM staged_posts s
  WHERE CAST(stamp AS DATE) = DATE '2021-10-10'
    AND NOT EXISTS (SELECT 1 FROM load_log l WHERE l.target = 'post_fact' AND l.file_name = s.file_name)
)
SELECT {_FACT_COLUMNS},
  (SELECT coalesce(max(seq_id), 0) FROM post_fact)
  + row_number() OVER (ORDER BY CASE WHEN kind = 'submission' THEN 0 ELSE 1 END, stamp, file_name, row_index) AS seq_id
FROM fresh
"""

BACKFILL_POST_FACT = f"""
WITH {STAGED_POSTS},
fresh AS (
  SELECT * FROM staged_posts s
  WHERE stamp IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM load_log l WHERE l.target = 'post_fact' AND l.file_name = s.file_name)
)
SELECT {_FACT_COLUMNS},
  (SELECT coalesce(max(seq_id), 0) FROM post_fact)
  + row_number() OVER (ORDER BY CAST(stamp AS DATE), CASE WHEN kind = 'submission' THEN 0 ELSE 1 END,
                       stamp, file_name, row_index) AS seq_id
FROM fresh
"""

LOAD_POST_FACT_COMPAT = f"""
WITH rows AS (
  SELECT *, {STAMP} AS stamp, {lenient('_c0')} AS row_index,
    CASE WHEN starts_with(file_name, 'comments_') THEN 1 ELSE 0 END AS kind_rank
  FROM post_rows
  WHERE NOT starts_with(file_name, 'comments_') OR starts_with(file_name, 'comments_2021_10_10')
)
SELECT author, author_flair_text, post_text, {lenient('likes', 'INTEGER')} AS likes, subreddit, subreddit_id, parent_id,
  strftime({day_of(epoch('created_utc'))}, '%Y-%m-%d') AS created_date,
  {lenient('score', 'INTEGER')} AS score, post_url,
  (SELECT count(*) FROM post_fact) + row_number() OVER (ORDER BY kind_rank, stamp, file_name, row_index) AS seq_id
FROM rows
"""

LOAD_AUTHOR_DIMENSION = """
SELECT DISTINCT id AS author_id, user_name AS author_name, 'user' AS author_type, created_date
FROM user_dim WHERE id IS NOT NULL
UNION
SELECT DISTINCT id, subreddit_name, 'subreddit', created_date FROM community_dim WHERE id IS NOT NULL
"""

LOAD_AUTHOR_DIMENSION_COMPAT = """
SELECT id AS author_id, id_name AS author_name, 'user' AS author_type, strftime(created_date, '%Y-%m-%d') AS created_date
FROM user_dim
UNION ALL
SELECT id, subreddit_name, 'subreddit', strftime(created_date, '%Y-%m-%d') FROM community_dim
"""

RELOAD_POST_FACT_DAY = f"""
WITH {STAGED_POSTS},
batch AS (
  SELECT *, row_number() OVER (ORDER BY kind = 'comment', stamp, file_name, row_index) AS place
  FROM staged_posts WHERE CAST(stamp AS DATE) = DATE '2021-10-04'
)
SELECT CAST(NULL AS DATE) AS batch_day, author, author_flair_text, post_text, likes, subreddit, subreddit_id, parent_id,
  created_date, score, post_url, seq_id
FROM post_fact
UNION ALL
SELECT DATE '2021-10-04', author, author_flair_text, post_text, likes, subreddit, subreddit_id, parent_id,
  created_date, score, post_url, place + (SELECT coalesce(max(seq_id), 0) FROM post_fact)
FROM batch
"""
