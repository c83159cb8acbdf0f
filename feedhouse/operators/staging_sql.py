"""Expected-result SQL (DuckDB dialect) for the staged rows, stated independently
of the DataFrame code in :mod:`feedhouse.operators.staging`.

Each constant is a ``WITH`` clause body defining one staged relation from
the landing tables; the query constants elsewhere build on them.
"""

# Leniently readable integer text, as in the DataFrame code.
_INT = r"'^\s*([+-]?\d+)(\.\d*)?\s*$'"


def lenient(col: str, typ: str = "BIGINT") -> str:
    """SQL for the lenient integer reading of ``col``."""
    return f"CASE WHEN regexp_matches({col}, {_INT}) THEN TRY_CAST(regexp_extract({col}, {_INT}, 1) AS {typ}) END"


def flag(col: str) -> str:
    """SQL for the lenient flag reading of ``col``."""
    return (
        f"coalesce({lenient(col, 'INTEGER')}, CASE WHEN lower({col}) = 'true' THEN 1 "
        f"WHEN lower({col}) = 'false' THEN 0 END)"
    )


def epoch(col: str) -> str:
    """SQL for epoch seconds of ``col`` within the years 1 to 9999."""
    s = lenient(col)
    return f"CASE WHEN {s} BETWEEN -62135596800 AND 253402300799 THEN {s} END"


def day_of(seconds: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({seconds}) / 86400) AS INTEGER))"


STAMP = (
    "try_strptime(regexp_extract(file_name, '\\d{4}_\\d{2}_\\d{2}-\\d{2}_\\d{2}_\\d{2}_(AM|PM)', 0), "
    "'%Y_%m_%d-%I_%M_%S_%p')"
)

STAGED_POSTS = f"""
staged_posts AS (
  SELECT
    file_name,
    {lenient('_c0')} AS row_index,
    {STAMP} AS stamp,
    CASE WHEN starts_with(file_name, 'comments_') THEN 'comment' ELSE 'submission' END AS kind,
    author, author_flair_text, post_text,
    {flag('likes')} AS likes,
    subreddit, subreddit_id, parent_id,
    make_timestamp(CAST({epoch('created_utc')} AS BIGINT) * 1000000) AS created_ts,
    {day_of(epoch('created_utc'))} AS created_date,
    {lenient('score', 'INTEGER')} AS score,
    post_url
  FROM (SELECT DISTINCT ON (file_name, _c0) * FROM post_rows)
)"""

STAGED_USERS = f"""
staged_users AS (
  SELECT
    file_name,
    {lenient('_c0')} AS row_index,
    {STAMP} AS stamp,
    id,
    substr(user_name, 3) AS user_name,
    name AS id_name,
    {flag('over18')} AS over18,
    profile_img, subreddit_type,
    {lenient('coalesce(subscribers, own_subscribers)')} AS subscribers,
    url,
    {flag('user_is_contributor')} AS user_is_contributor,
    {flag('user_is_moderator')} AS user_is_moderator,
    {flag('user_is_subscriber')} AS user_is_subscriber,
    {day_of(epoch('created_utc'))} AS created_date
  FROM (SELECT DISTINCT ON (file_name, _c0) * FROM user_rows)
)"""

STAGED_COMMUNITIES = f"""
staged_communities AS (
  SELECT
    file_name,
    {lenient('_c0')} AS row_index,
    {STAMP} AS stamp,
    id,
    name AS id_name,
    subreddit_name, subreddit_type, description,
    {lenient('subscribers')} AS subscribers,
    url,
    {flag('user_is_contributor')} AS user_is_contributor,
    {flag('user_is_moderator')} AS user_is_moderator,
    {flag('user_is_subscriber')} AS user_is_subscriber,
    title,
    {day_of(epoch('created_utc'))} AS created_date
  FROM (SELECT DISTINCT ON (file_name, _c0) * FROM community_rows)
)"""
