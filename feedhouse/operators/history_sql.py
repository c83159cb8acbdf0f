"""Expected-result SQL (DuckDB dialect) for the attribute histories in
:mod:`feedhouse.operators.history`."""

from feedhouse.operators.staging_sql import STAGED_COMMUNITIES, STAGED_USERS


def _history(staged: str, relation: str, tracked: list[str]) -> str:
    cols = ", ".join(tracked)
    return f"""
WITH {staged},
ordered AS (
  SELECT id, {cols}, stamp,
    lag(({cols})) OVER w AS prev_state,
    row_number() OVER w AS pos,
    ({cols}) AS state
  FROM {relation} WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY stamp NULLS FIRST, file_name, row_index)
),
opens AS (
  SELECT * FROM ordered WHERE pos = 1 OR state IS DISTINCT FROM prev_state
),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS version,
    lead(stamp) OVER (PARTITION BY id ORDER BY pos) AS valid_to
  FROM opens
)
SELECT id, CAST(version AS INTEGER) AS version, {cols}, stamp AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
"""


USER_HISTORY_SCD2 = _history(
    STAGED_USERS,
    "staged_users",
    [
        "user_name", "id_name", "over18", "profile_img", "subreddit_type", "subscribers", "url",
        "user_is_contributor", "user_is_moderator", "user_is_subscriber", "created_date",
    ],
)

COMMUNITY_HISTORY_SCD2 = _history(
    STAGED_COMMUNITIES,
    "staged_communities",
    [
        "id_name", "subreddit_name", "subreddit_type", "description", "subscribers", "url",
        "user_is_contributor", "user_is_moderator", "user_is_subscriber", "title", "created_date",
    ],
)
