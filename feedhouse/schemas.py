"""Column lists and schemas of the landing rows, staging rows and warehouse tables.

Warehouse column order matters: appends are positional, so every writer
selects columns in the order listed here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed increment rows: every value is text as read from the CSV file, plus
# the file name and the zero-based row index (``_c0``) written in the file.
USER_LANDING_COLUMNS = [
    "user_name",
    "profile_img",
    "subscribers",
    "own_subscribers",
    "name",
    "id",
    "created_utc",
    "user_is_subscriber",
    "user_is_contributor",
    "user_is_moderator",
    "subreddit_type",
    "over18",
    "url",
]

COMMUNITY_LANDING_COLUMNS = [
    "subreddit_name",
    "description",
    "subscribers",
    "name",
    "id",
    "created_utc",
    "user_is_subscriber",
    "user_is_contributor",
    "user_is_moderator",
    "subreddit_type",
    "title",
    "url",
]

POST_LANDING_COLUMNS = [
    "author",
    "author_flair_text",
    "post_text",
    "likes",
    "subreddit_id",
    "created_utc",
    "score",
    "post_url",
    "subreddit",
    "parent_id",
]

LANDING_COLUMNS = {
    "user": USER_LANDING_COLUMNS,
    "community": COMMUNITY_LANDING_COLUMNS,
    "post": POST_LANDING_COLUMNS,
}

# Flag columns of each landing table.
USER_FLAGS = ["over18", "user_is_subscriber", "user_is_contributor", "user_is_moderator"]
COMMUNITY_FLAGS = ["user_is_subscriber", "user_is_contributor", "user_is_moderator"]
POST_FLAGS = ["likes"]


def landing_schema(entity: str) -> T.StructType:
    """All-text schema of a landed row of ``entity`` (user, community, post)."""
    fields = [T.StructField("file_name", T.StringType()), T.StructField("_c0", T.StringType())]
    fields += [T.StructField(c, T.StringType()) for c in LANDING_COLUMNS[entity]]
    return T.StructType(fields)


USER_DIM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("id_name", T.StringType()),
        T.StructField("over18", T.IntegerType()),
        T.StructField("profile_img", T.StringType()),
        T.StructField("subreddit_type", T.StringType()),
        T.StructField("subscribers", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("user_is_contributor", T.IntegerType()),
        T.StructField("user_is_moderator", T.IntegerType()),
        T.StructField("user_is_subscriber", T.IntegerType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("updated_date", T.DateType()),
    ]
)

COMMUNITY_DIM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("id_name", T.StringType()),
        T.StructField("subreddit_name", T.StringType()),
        T.StructField("subreddit_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("subscribers", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("user_is_contributor", T.IntegerType()),
        T.StructField("user_is_moderator", T.IntegerType()),
        T.StructField("user_is_subscriber", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("updated_date", T.DateType()),
    ]
)

POST_FACT_SCHEMA = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("post_text", T.StringType()),
        T.StructField("likes", T.IntegerType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("post_url", T.StringType()),
        T.StructField("seq_id", T.LongType()),
    ]
)

AUTHOR_SCHEMA = T.StructType(
    [
        T.StructField("author_id", T.StringType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("author_type", T.StringType()),
        T.StructField("created_date", T.DateType()),
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

USER_DIM_COLUMNS = USER_DIM_SCHEMA.fieldNames()
COMMUNITY_DIM_COLUMNS = COMMUNITY_DIM_SCHEMA.fieldNames()
POST_FACT_COLUMNS = POST_FACT_SCHEMA.fieldNames()
AUTHOR_COLUMNS = AUTHOR_SCHEMA.fieldNames()

# Attributes a dimension merge or history compares, in column order.
USER_ATTRIBUTES = [c for c in USER_DIM_COLUMNS if c not in ("id", "updated_date")]
COMMUNITY_ATTRIBUTES = [c for c in COMMUNITY_DIM_COLUMNS if c not in ("id", "updated_date")]

# Landing table that feeds each warehouse target, as recorded in the load log.
TARGET_OF_SOURCE = {"user_rows": "user_dim", "community_rows": "community_dim", "post_rows": "post_fact"}
