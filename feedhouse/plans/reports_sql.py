"""Expected-result SQL (DuckDB dialect) for the reports in :mod:`feedhouse.plans.reports`.

Each constant states what one report returns over the landing and
warehouse tables, registered as views under their table names. Tests
compare the DataFrame jobs with these statements.
"""

from feedhouse.operators.staging_sql import STAGED_COMMUNITIES, STAGED_POSTS, STAGED_USERS, STAMP

_REAL = "CASE WHEN author <> '[deleted]' THEN author END"

POSTS_BY_COMMUNITY_DAY = f"""
WITH {STAGED_POSTS}
SELECT subreddit_id, created_date,
  count(*) FILTER (WHERE kind = 'submission') AS submissions,
  count(*) FILTER (WHERE kind = 'comment') AS comments,
  CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
  count(DISTINCT {_REAL}) AS authors
FROM staged_posts
WHERE subreddit_id IS NOT NULL AND created_date IS NOT NULL
GROUP BY subreddit_id, created_date
"""

TOP_COMMUNITIES_DAILY = f"""
WITH {STAGED_POSTS},
daily AS (
  SELECT subreddit_id, created_date, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score, count(*) AS posts
  FROM staged_posts WHERE subreddit_id IS NOT NULL AND created_date IS NOT NULL
  GROUP BY subreddit_id, created_date
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY created_date ORDER BY total_score DESC, posts DESC, subreddit_id) AS rank
  FROM daily
)
SELECT created_date, CAST(rank AS INTEGER) AS rank, subreddit_id, total_score, posts FROM ranked WHERE rank <= 10
"""

AUTHOR_ACTIVITY = f"""
WITH {STAGED_POSTS}
SELECT author,
  count(*) FILTER (WHERE kind = 'submission') AS submissions,
  count(*) FILTER (WHERE kind = 'comment') AS comments,
  CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
  min(created_date) AS first_day, max(created_date) AS last_day,
  count(DISTINCT created_date) AS active_days,
  count(DISTINCT subreddit_id) AS communities
FROM staged_posts
WHERE author IS NOT NULL AND author <> '[deleted]'
GROUP BY author
"""

DAILY_ACTIVE_AUTHORS = f"""
WITH {STAGED_POSTS}
SELECT created_date, count(*) AS posts, count(DISTINCT {_REAL}) AS authors,
  count(*) FILTER (WHERE author = '[deleted]') AS deleted
FROM staged_posts WHERE created_date IS NOT NULL
GROUP BY created_date
"""

COMMENTS_PER_SUBMISSION = f"""
WITH {STAGED_POSTS},
subs AS (
  SELECT post_url, count(*) AS observations,
    arg_min(subreddit_id, (stamp, file_name, row_index)) AS subreddit_id
  FROM staged_posts WHERE kind = 'submission' AND post_url IS NOT NULL GROUP BY post_url
),
coms AS (
  SELECT post_url, count(*) AS comments,
    count(*) FILTER (WHERE starts_with(parent_id, 't3_')) AS top_level,
    count(DISTINCT {_REAL}) AS commenters
  FROM staged_posts WHERE kind = 'comment' AND post_url IS NOT NULL GROUP BY post_url
)
SELECT s.post_url, s.subreddit_id, s.observations,
  coalesce(c.comments, 0) AS comments, coalesce(c.top_level, 0) AS top_level,
  coalesce(c.commenters, 0) AS commenters
FROM subs s LEFT JOIN coms c USING (post_url)
"""

TOP_SUBMISSIONS_PER_COMMUNITY = f"""
WITH {STAGED_POSTS},
best AS (
  SELECT subreddit_id, post_url, max(score) AS best_score,
    arg_max(post_text, (score, stamp, file_name, row_index)) AS title
  FROM staged_posts
  WHERE kind = 'submission' AND subreddit_id IS NOT NULL AND post_url IS NOT NULL AND score IS NOT NULL
  GROUP BY subreddit_id, post_url
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subreddit_id ORDER BY best_score DESC, post_url) AS rank FROM best
)
SELECT subreddit_id, CAST(rank AS INTEGER) AS rank, post_url, best_score, title FROM ranked WHERE rank <= 3
"""

SUBMISSION_SCORE_TRAJECTORY = f"""
WITH {STAGED_POSTS}
SELECT post_url, count(*) AS observations,
  arg_min(stamp, (stamp, file_name, row_index)) AS first_stamp,
  arg_max(stamp, (stamp, file_name, row_index)) AS last_stamp,
  (list(score ORDER BY stamp NULLS FIRST, file_name, row_index))[1] AS first_score,
  (list(score ORDER BY stamp DESC NULLS LAST, file_name DESC, row_index DESC))[1] AS last_score,
  max(score) AS max_score,
  list_sort(list(DISTINCT split_part(file_name, '_', 1))) AS feeds
FROM staged_posts WHERE kind = 'submission' AND post_url IS NOT NULL
GROUP BY post_url
"""

LINK_DOMAIN_COUNTS = f"""
WITH {STAGED_POSTS}
SELECT lower(regexp_extract(post_url, '://([^/?#:]*)', 1)) AS host,
  count(*) AS rows, count(DISTINCT post_url) AS urls, count(DISTINCT subreddit_id) AS communities
FROM staged_posts
WHERE kind = 'submission' AND post_url IS NOT NULL AND contains(post_url, '://')
GROUP BY host
"""

FLAIR_USAGE = f"""
WITH {STAGED_POSTS}
SELECT subreddit_id, author_flair_text AS flair, count(*) AS rows, count(DISTINCT {_REAL}) AS authors
FROM staged_posts WHERE subreddit_id IS NOT NULL AND author_flair_text IS NOT NULL
GROUP BY subreddit_id, author_flair_text
"""

HOURLY_ACTIVITY_PROFILE = f"""
WITH {STAGED_POSTS},
hourly AS (
  SELECT subreddit_id, CAST(hour(created_ts) AS INTEGER) AS hour_of_day, count(*) AS posts
  FROM staged_posts WHERE subreddit_id IS NOT NULL AND created_ts IS NOT NULL
  GROUP BY subreddit_id, hour_of_day
)
SELECT subreddit_id, hour_of_day, posts, posts / sum(posts) OVER (PARTITION BY subreddit_id) AS share FROM hourly
"""

AUTHOR_SESSIONS = f"""
WITH {STAGED_POSTS},
rows AS (
  SELECT author, subreddit_id, created_ts,
    lag(created_ts) OVER (PARTITION BY author ORDER BY created_ts) AS prev_ts
  FROM staged_posts
  WHERE created_ts IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
),
flagged AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR epoch(created_ts) - epoch(prev_ts) > 1800 THEN 1 ELSE 0 END AS opens FROM rows
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY author ORDER BY created_ts, opens DESC ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged
)
SELECT author, min(created_ts) AS session_start, max(created_ts) AS session_end, count(*) AS posts,
  count(DISTINCT subreddit_id) AS communities
FROM numbered GROUP BY author, session
"""

ACCOUNT_AGE_AT_POST = f"""
WITH {STAGED_POSTS},
accounts AS (
  SELECT user_name, min(created_date) AS account_date FROM user_dim
  WHERE user_name IS NOT NULL GROUP BY user_name HAVING min(created_date) IS NOT NULL
),
aged AS (
  SELECT p.author, p.created_date - a.account_date AS age_days
  FROM staged_posts p JOIN accounts a ON p.author = a.user_name
  WHERE p.created_date IS NOT NULL
)
SELECT CASE WHEN age_days < 0 THEN 'before_account' WHEN age_days < 30 THEN '0-29' WHEN age_days < 365 THEN '30-364'
            WHEN age_days < 1825 THEN '365-1824' ELSE '1825+' END AS band,
  count(*) AS posts, count(DISTINCT author) AS authors
FROM aged GROUP BY band
"""

NEW_COMMUNITY_DISCOVERY = f"""
WITH {STAGED_POSTS},
seen AS (
  SELECT id, subreddit_name, file_name,
    CAST(regexp_extract(_c0, '^\\s*([+-]?\\d+)', 1) AS BIGINT) AS row_index, {STAMP} AS stamp
  FROM (SELECT DISTINCT ON (file_name, _c0) * FROM community_rows)
  WHERE starts_with(file_name, 'new_subreddits') AND id IS NOT NULL
    AND id NOT IN (SELECT id FROM community_dim WHERE id IS NOT NULL)
),
fresh AS (
  SELECT id, arg_min(subreddit_name, (stamp, file_name, row_index)) AS name,
    min(stamp) AS first_stamp_min, arg_min(stamp, (stamp, file_name, row_index)) AS first_stamp, count(*) AS sightings
  FROM seen GROUP BY id
),
posts AS (SELECT subreddit_id, count(*) AS posts FROM staged_posts WHERE subreddit_id IS NOT NULL GROUP BY subreddit_id)
SELECT f.id, f.name, f.first_stamp, f.sightings, coalesce(p.posts, 0) AS posts
FROM fresh f LEFT JOIN posts p ON p.subreddit_id = 't5_' || f.id
"""

COMMUNITY_TYPE_MIX = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST, subscribers DESC NULLS LAST) AS r
  FROM community_dim WHERE id IS NOT NULL
)
SELECT subreddit_type, count(*) AS communities, CAST(coalesce(sum(subscribers), 0) AS BIGINT) AS subscribers,
  count(*) FILTER (WHERE updated_date IS NULL) AS never_updated
FROM ranked WHERE r = 1 GROUP BY subreddit_type
"""

SCORE_PERCENTILES = f"""
WITH {STAGED_POSTS},
ranked AS (
  SELECT subreddit_id, score,
    row_number() OVER (PARTITION BY subreddit_id ORDER BY score) AS pos,
    count(*) OVER (PARTITION BY subreddit_id) AS n
  FROM staged_posts WHERE subreddit_id IS NOT NULL AND score IS NOT NULL
)
SELECT subreddit_id, any_value(n) AS posts,
  max(score) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
  max(score) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
  max(score) FILTER (WHERE pos = CAST(ceil(0.99 * n) AS BIGINT)) AS p99,
  max(score) AS max_score
FROM ranked GROUP BY subreddit_id
"""

COMMUNITY_AUTHOR_OVERLAP = f"""
WITH {STAGED_POSTS},
pairs AS (
  SELECT DISTINCT subreddit_id, author FROM staged_posts
  WHERE subreddit_id IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
),
sizes AS (SELECT subreddit_id, count(*) AS n FROM pairs GROUP BY subreddit_id),
shared AS (
  SELECT a.subreddit_id AS community_a, b.subreddit_id AS community_b, count(*) AS shared
  FROM pairs a JOIN pairs b ON a.author = b.author AND a.subreddit_id < b.subreddit_id
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT community_a, community_b, shared, sa.n + sb.n - shared AS union_size, shared / (sa.n + sb.n - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.subreddit_id = community_a JOIN sizes sb ON sb.subreddit_id = community_b
"""

LATE_POST_ROWS = f"""
WITH {STAGED_POSTS},
timed AS (
  SELECT *, (epoch(stamp) - epoch(created_ts)) / 3600.0 AS lateness_hours FROM staged_posts
  WHERE created_ts IS NOT NULL AND stamp IS NOT NULL
)
SELECT file_name, row_index, kind, subreddit_id, created_ts, stamp, lateness_hours,
  CASE WHEN lateness_hours > 24 THEN 'late' ELSE 'ahead' END AS category
FROM timed WHERE lateness_hours > 24 OR lateness_hours < 0
"""

USER_IDENTITY_CONFLICTS = f"""
WITH {STAGED_USERS},
pairs AS (SELECT DISTINCT id, user_name FROM staged_users WHERE id IS NOT NULL AND user_name IS NOT NULL)
SELECT 'id_names' AS kind, id AS value, list_sort(list(user_name)) AS variants FROM pairs GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'name_ids' AS kind, user_name AS value, list_sort(list(id)) AS variants FROM pairs GROUP BY user_name HAVING count(*) >= 2
"""

ORPHAN_POST_COMMUNITIES = f"""
WITH {STAGED_POSTS},
known AS (
  SELECT id_name AS k FROM community_dim WHERE id_name IS NOT NULL
  UNION SELECT name FROM community_rows WHERE name IS NOT NULL
)
SELECT subreddit_id, count(*) AS posts, min(stamp) AS first_stamp, max(stamp) AS last_stamp,
  list_sort(list(DISTINCT subreddit) FILTER (WHERE subreddit IS NOT NULL)) AS names
FROM staged_posts
WHERE subreddit_id IS NOT NULL AND subreddit_id NOT IN (SELECT k FROM known)
GROUP BY subreddit_id
"""

ORPHAN_POST_AUTHORS = f"""
WITH {STAGED_POSTS},
known AS (
  SELECT user_name AS k FROM user_dim WHERE user_name IS NOT NULL
  UNION SELECT substr(user_name, 3) FROM user_rows WHERE user_name IS NOT NULL
)
SELECT author, count(*) AS posts, count(DISTINCT subreddit_id) AS communities
FROM staged_posts
WHERE author IS NOT NULL AND author <> '[deleted]' AND author NOT IN (SELECT k FROM known)
GROUP BY author
"""

POST_FACT_STAR_VIEW = """
WITH c AS (
  SELECT id_name, subreddit_name, subreddit_type,
    row_number() OVER (PARTITION BY id_name ORDER BY updated_date DESC NULLS LAST, subreddit_name NULLS LAST,
                       subreddit_type NULLS LAST) AS r
  FROM community_dim WHERE id_name IS NOT NULL
),
u AS (
  SELECT user_name, created_date,
    row_number() OVER (PARTITION BY user_name ORDER BY updated_date DESC NULLS LAST, created_date NULLS LAST) AS r
  FROM user_dim WHERE user_name IS NOT NULL AND user_name <> '[deleted]'
)
SELECT f.seq_id, f.subreddit_id, c.subreddit_name AS community_name, c.subreddit_type AS community_type,
  f.author, u.created_date AS author_created, f.created_date, f.score
FROM post_fact f
LEFT JOIN c ON c.id_name = f.subreddit_id AND c.r = 1
LEFT JOIN u ON u.user_name = f.author AND u.r = 1
"""

COMMUNITY_SUBSCRIBER_SERIES = f"""
WITH {STAGED_COMMUNITIES}
SELECT id, CAST(stamp AS DATE) AS day,
  arg_max(subscribers, (stamp, file_name, row_index)) AS subscribers,
  count(*) AS observations, min(subscribers) AS low, max(subscribers) AS high
FROM staged_communities WHERE id IS NOT NULL AND subscribers IS NOT NULL
GROUP BY id, CAST(stamp AS DATE)
"""

COMMUNITY_GROWTH_RANKING = f"""
WITH {STAGED_COMMUNITIES},
g AS (
  SELECT id, arg_min(subscribers, (stamp, file_name, row_index)) AS first_subscribers,
    arg_max(subscribers, (stamp, file_name, row_index)) AS last_subscribers
  FROM staged_communities WHERE id IS NOT NULL AND subscribers IS NOT NULL
  GROUP BY id HAVING count(*) >= 2
),
r AS (SELECT *, last_subscribers - first_subscribers AS growth,
        row_number() OVER (ORDER BY last_subscribers - first_subscribers DESC, id) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, id, first_subscribers, last_subscribers, growth FROM r WHERE rank <= 20
"""

POPULAR_RANK_HISTORY = f"""
WITH rows AS (
  SELECT id, file_name, CAST(regexp_extract(_c0, '^\\s*([+-]?\\d+)', 1) AS BIGINT) + 1 AS position,
    CAST({STAMP} AS DATE) AS day
  FROM (SELECT DISTINCT ON (file_name, _c0) * FROM community_rows)
  WHERE starts_with(file_name, 'popular_subreddits')
),
files AS (SELECT day, count(DISTINCT file_name) AS files_that_day FROM rows GROUP BY day)
SELECT r.id, r.day, min(position) AS best_position, count(DISTINCT file_name) AS appearances,
  any_value(f.files_that_day) AS files_that_day
FROM rows r JOIN files f ON f.day IS NOT DISTINCT FROM r.day
WHERE r.id IS NOT NULL
GROUP BY r.id, r.day
"""

FEED_OVERLAP_USERS = f"""
WITH rows AS (
  SELECT id, CAST({STAMP} AS DATE) AS day,
    CASE WHEN starts_with(file_name, 'popular_redditors') THEN 'popular'
         WHEN starts_with(file_name, 'new_redditors') THEN 'new' END AS feed
  FROM (SELECT DISTINCT ON (file_name, _c0) * FROM user_rows) WHERE id IS NOT NULL
)
SELECT day, id, count(*) FILTER (WHERE feed = 'popular') AS popular_rows, count(*) FILTER (WHERE feed = 'new') AS new_rows
FROM rows GROUP BY day, id
HAVING count(*) FILTER (WHERE feed = 'popular') > 0 AND count(*) FILTER (WHERE feed = 'new') > 0
"""

FACT_AUTHOR_COVERAGE = """
WITH names AS (SELECT DISTINCT user_name FROM user_dim WHERE user_name IS NOT NULL),
fullnames AS (SELECT DISTINCT id_name FROM user_dim WHERE id_name IS NOT NULL)
SELECT created_date, count(*) AS rows,
  count(*) FILTER (WHERE author IS NOT NULL AND author <> '[deleted]') AS authored,
  count(*) FILTER (WHERE author <> '[deleted]' AND author IN (SELECT user_name FROM names)) AS matched_user_name,
  count(*) FILTER (WHERE author <> '[deleted]' AND author IN (SELECT id_name FROM fullnames)) AS matched_fullname
FROM post_fact GROUP BY created_date
"""
