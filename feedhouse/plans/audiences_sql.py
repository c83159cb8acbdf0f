"""Expected-result SQL (DuckDB dialect) for the reports in :mod:`feedhouse.plans.audiences`."""

from feedhouse.operators.staging_sql import STAGED_COMMUNITIES, STAGED_POSTS, STAGED_USERS, STAMP, epoch
from feedhouse.plans.reports_sql import COMMUNITY_AUTHOR_OVERLAP

POSTS_WITH_COMMUNITY_AS_OF = f"""
WITH {STAGED_POSTS}, {STAGED_COMMUNITIES},
seen AS (
  SELECT p.file_name, p.row_index, c.subreddit_name, c.subreddit_type, c.subscribers, c.stamp,
    row_number() OVER (PARTITION BY p.file_name, p.row_index ORDER BY c.stamp DESC, c.file_name DESC, c.row_index DESC) AS r
  FROM staged_posts p JOIN staged_communities c ON c.id_name = p.subreddit_id AND c.stamp <= p.created_ts
),
held AS (
  SELECT *, row_number() OVER (PARTITION BY id_name ORDER BY updated_date DESC NULLS LAST, subreddit_name NULLS LAST,
    subreddit_type NULLS LAST, subscribers NULLS LAST) AS r
  FROM community_dim
)
SELECT p.file_name, p.row_index, p.subreddit_id, p.created_ts, p.score,
  CASE WHEN s.r = 1 THEN s.subreddit_name ELSE h.subreddit_name END AS community_name,
  CASE WHEN s.r = 1 THEN s.subreddit_type ELSE h.subreddit_type END AS community_type,
  CASE WHEN s.r = 1 THEN s.subscribers ELSE h.subscribers END AS subscribers,
  CASE WHEN s.r = 1 THEN 'increment' WHEN h.r = 1 THEN 'dimension' ELSE 'none' END AS source,
  s.stamp AS known_at
FROM staged_posts p
LEFT JOIN (SELECT * FROM seen WHERE r = 1) s ON s.file_name = p.file_name AND s.row_index = p.row_index
LEFT JOIN (SELECT * FROM held WHERE r = 1) h ON h.id_name = p.subreddit_id AND p.created_ts IS NOT NULL
"""

COMMUNITY_HOURLY_COUNTS_WINDOW = f"""
WITH {STAGED_POSTS},
rows AS (SELECT * FROM staged_posts WHERE created_ts IS NOT NULL AND subreddit_id IS NOT NULL),
files AS (SELECT file_name, stamp, max(created_ts) AS newest FROM rows GROUP BY ALL),
marks AS (
  SELECT file_name, max(newest) OVER (ORDER BY stamp NULLS FIRST, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - INTERVAL 24 HOURS AS mark
  FROM files
),
timed AS (
  SELECT subreddit_id, date_trunc('hour', created_ts) AS hour, kind = 'comment' AS comment, score,
    coalesce(date_trunc('hour', created_ts) + INTERVAL 1 HOUR <= mark, false) AS late
  FROM rows JOIN marks USING (file_name)
)
SELECT subreddit_id, hour, count(*) AS posts, count(*) FILTER (comment) AS comments,
  CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
  count(*) FILTER (late) AS late_posts, count(*) FILTER (late AND comment) AS late_comments,
  CAST(coalesce(sum(score) FILTER (late), 0) AS BIGINT) AS late_score
FROM timed GROUP BY subreddit_id, hour
"""

COMMUNITY_RECOMMENDATIONS = f"""
WITH overlap AS ({COMMUNITY_AUTHOR_OVERLAP}),
related AS (
  SELECT community_a AS own, community_b AS other, jaccard FROM overlap
  UNION ALL SELECT community_b, community_a, jaccard FROM overlap
),
members AS (
  SELECT DISTINCT author, subreddit_id FROM post_rows
  WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit_id IS NOT NULL
),
scored AS (
  SELECT m.author, r.other AS subreddit_id, round(sum(r.jaccard), 9) AS score
  FROM members m JOIN related r ON r.own = m.subreddit_id
  WHERE NOT EXISTS (SELECT 1 FROM members k WHERE k.author = m.author AND k.subreddit_id = r.other)
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY score DESC, subreddit_id) AS rank FROM scored)
SELECT author, CAST(rank AS INTEGER) AS rank, subreddit_id, score FROM ranked WHERE rank <= 10
"""

AUTHOR_RETENTION_COHORTS = f"""
WITH {STAGED_POSTS},
weeks AS (
  SELECT DISTINCT author, CAST(date_trunc('week', created_ts) AS DATE) AS week
  FROM staged_posts WHERE created_ts IS NOT NULL AND author <> '[deleted]'
),
cohorts AS (SELECT author, min(week) AS cohort_week FROM weeks GROUP BY author),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS active,
  count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (author) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""

LATEST_COMMENTS = f"""
comments AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {STAMP} DESC NULLS LAST, file_name DESC, CAST(_c0 AS BIGINT) DESC) AS r
    FROM (SELECT DISTINCT ON (file_name, _c0) * FROM comment_rows)
  ) WHERE r = 1 OR id IS NULL
)"""

AUTHOR_REPLY_NETWORK = f"""
WITH {LATEST_COMMENTS},
answers AS (
  SELECT c.author, p.author AS answered, c.link_id, make_timestamp({epoch('c.created_utc')} * 1000000) AS created_ts
  FROM comments c JOIN comments p ON c.parent_id = 't1_' || p.id
  WHERE c.author <> '[deleted]' AND p.author <> '[deleted]'
)
SELECT author, answered, count(*) AS replies, count(DISTINCT link_id) AS threads, min(created_ts) AS first_reply,
  EXISTS (SELECT 1 FROM answers b WHERE b.author = a.answered AND b.answered = a.author) AS mutual
FROM answers a GROUP BY author, answered
"""

AUTHOR_DIMENSION_STAR_JOIN = """
WITH authors AS (SELECT DISTINCT id, user_name, created_date FROM user_dim WHERE id IS NOT NULL),
named AS (SELECT user_name, count(*) AS author_rows, min(id) AS author_id FROM authors WHERE user_name <> '[deleted]' GROUP BY user_name)
SELECT seq_id, author, created_date,
  CASE WHEN author IS NULL OR author = '[deleted]' THEN 'no_author' WHEN author_id IS NULL THEN 'unmatched' ELSE 'matched' END AS status,
  coalesce(author_rows, 0) AS author_rows, author_id,
  (SELECT min(a.created_date) FROM authors a WHERE a.id = author_id AND a.user_name = author) AS author_created
FROM post_fact LEFT JOIN named ON user_name = author
"""

LOAD_USER_DIMENSION_REJECTS = f"""
WITH {STAGED_USERS}
SELECT * FROM staged_users
WHERE id IS NULL AND file_name NOT IN (SELECT file_name FROM load_log WHERE target = 'user_dim')
"""

_PLACES = {"all": ("NULL", "NULL"), "type": ("community_type", "NULL"), "community": ("community_type", "subreddit_id")}
_PERIODS = {"all": "NULL", "month": "CAST(date_trunc('month', created_date) AS DATE)", "day": "created_date"}

ACTIVITY_ROLLUP = """
WITH held AS (
  SELECT id_name, subreddit_type AS community_type, row_number() OVER (PARTITION BY id_name
    ORDER BY updated_date DESC NULLS LAST, subreddit_name NULLS LAST, subreddit_type NULLS LAST) AS r
  FROM community_dim
),
facts AS (SELECT f.*, community_type FROM post_fact f LEFT JOIN held ON id_name = subreddit_id AND r = 1)
""" + " UNION ALL ".join(
    f"""
SELECT '{place}' AS place_level, CAST({kind} AS VARCHAR) AS community_type, CAST({community} AS VARCHAR) AS subreddit_id,
  '{level}' AS period_level, CAST({period} AS DATE) AS period,
  count(*) FILTER (parent_id = 'n/a_submissions') AS submissions,
  count(*) FILTER (parent_id IS DISTINCT FROM 'n/a_submissions') AS comments,
  CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
  count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS authors
FROM facts GROUP BY 2, 3, 5 HAVING count(*) > 0"""
    for place, (kind, community) in _PLACES.items()
    for level, period in _PERIODS.items()
)
