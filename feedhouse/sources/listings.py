"""Fetched listing pages: validation, flattening and field profiling.

A listing page is one HTTP response, stored with its entity, feed, fetch
time and status. A good page is a JSON document with an array at
``data.children``; each child's ``data`` object is one record. Records are
parsed as ``map<string, string>``, so a missing field and a JSON null both
read as NULL, a field that appears in only some records never breaks the
parse, and unknown fields are simply ignored.

Flattened values are text the way the increment files have always held
them: booleans as 'True'/'False', integers in decimal, ``created_utc`` as
integer seconds with '.0' when whole, strings unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions import scalars as S

# Children are first read as text, one by one, so that a malformed one doesn't
# take its neighbours with it.
LISTING_SCHEMA = "struct<data: struct<children: array<string>>>"
CHILD_SCHEMA = "struct<kind: string, data: map<string, string>>"

# Landed column <- record field, per entity, in landed column order.
USER_FIELDS = [
    ("user_name", "display_name"),
    ("profile_img", "icon_img"),
    ("subscribers", "subscribers"),
    ("name", "name"),
    ("id", "id"),
    ("created_utc", "created_utc"),
    ("user_is_subscriber", "user_is_subscriber"),
    ("user_is_contributor", "user_is_contributor"),
    ("user_is_moderator", "user_is_moderator"),
    ("subreddit_type", "subreddit_type"),
    ("over18", "over18"),
    ("url", "url"),
]
COMMUNITY_FIELDS = [
    ("subreddit_name", "display_name"),
    ("description", "description"),
    ("subscribers", "subscribers"),
    ("name", "name"),
    ("id", "id"),
    ("created_utc", "created_utc"),
    ("user_is_subscriber", "user_is_subscriber"),
    ("user_is_contributor", "user_is_contributor"),
    ("user_is_moderator", "user_is_moderator"),
    ("subreddit_type", "subreddit_type"),
    ("title", "title"),
    ("url", "url"),
]
SUBMISSION_FIELDS = [
    ("author", "author"),
    ("author_flair_text", "author_flair_text"),
    ("post_text", "title"),
    ("likes", "likes"),
    ("subreddit_id", "subreddit_id"),
    ("created_utc", "created_utc"),
    ("score", "score"),
    ("post_url", "url"),
    ("subreddit", "subreddit"),
    ("parent_id", None),
]
COMMENT_FIELDS = [
    ("author", "author"),
    ("author_flair_text", "author_flair_text"),
    ("post_text", None),
    ("likes", "likes"),
    ("subreddit_id", "subreddit_id"),
    ("created_utc", "created_utc"),
    ("score", "score"),
    ("post_url", "link_url"),
    ("subreddit", "subreddit"),
    ("parent_id", "parent_id"),
]

# Entity -> (record fields, file name infix, constant columns).
ENTITIES = {
    "user": (USER_FIELDS, "redditors"),
    "community": (COMMUNITY_FIELDS, "subreddits"),
    "submission": (SUBMISSION_FIELDS, "submission"),
    "comment": (COMMENT_FIELDS, None),
}

# Constants written in place of a missing source field.
SUBMISSION_PARENT = "n/a_submissions"
COMMENT_TITLE = "null"

BOOLEAN_FIELDS = {"user_is_subscriber", "user_is_contributor", "user_is_moderator", "over18", "likes"}


def rejection_reason(status: Column | str = "status", body: Column | str = "body") -> Column:
    """Why a page cannot be flattened, or NULL when it can.

    'status' for a non-200 response, then 'not_json' for a body that is not
    a JSON document, then 'no_children' when ``data.children`` is not an
    array. An empty array is a valid, empty listing.
    """
    st = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    # A parser stops after the first document. As a field, and inside brackets,
    # what follows it no longer parses.
    strict = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}
    field = F.from_json(F.concat(F.lit('{"page":'), b, F.lit("}")), "page string, broken string", strict)
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    readable = b.isNotNull() & field["broken"].isNull() & F.coalesce(alone, F.lit(False))
    return (
        F.when(st.isNull() | (st != 200), F.lit("status"))
        .when(~readable, F.lit("not_json"))
        .when(F.from_json(b, LISTING_SCHEMA)["data"]["children"].isNull(), F.lit("no_children"))
    )


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be flattened, with the reason; bodies unchanged."""
    return (
        pages.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("page_id", "entity", "feed", "fetched_at", "status", "reason", "body")
    )


def valid_pages(pages: DataFrame) -> DataFrame:
    return pages.where(rejection_reason().isNull())


def _last_values(rec: Column) -> Column:
    """``rec`` with the last value of each key that it holds more than once."""
    keys = F.array_distinct(F.map_keys(rec))
    last = F.transform(keys, lambda k: F.element_at(F.filter(F.map_entries(rec), lambda e: e["key"] == k), -1)["value"])
    return F.when(F.size(keys) < F.size(F.map_keys(rec)), F.map_from_arrays(keys, last)).otherwise(rec)


def records(pages: DataFrame) -> DataFrame:
    """One row per child object of each valid page, with its position among the
    page's children and its record as a text map, null for a child without one."""
    parsed = valid_pages(pages).select(
        "page_id", "entity", "feed", "fetched_at", F.from_json("body", LISTING_SCHEMA).alias("doc")
    )
    page = ["page_id", "entity", "feed", "fetched_at"]
    children = parsed.select(*page, F.posexplode("doc.data.children").alias("row_index", "child")).where(F.col("child").startswith("{"))
    read = children.select(*page, F.col("row_index").cast("bigint"), F.from_json("child", CHILD_SCHEMA)["data"].alias("rec"))
    return read.withColumn("rec", _last_values(F.col("rec")))


def _epoch_text(v: Column) -> Column:
    """Epoch seconds as written by the fetcher: integer seconds plus '.0'
    when whole, else the shortest decimal."""
    x = v.try_cast("double")
    whole = x == F.floor(x)
    frac = F.regexp_replace(F.format_string("%.6f", x), "0+$", "")
    return F.when(x.isNull(), v).when(whole, F.concat(F.floor(x).cast("bigint").cast("string"), F.lit(".0"))).otherwise(frac)


def _field_text(rec: Column, field: str) -> Column:
    v = rec.getItem(field)
    if field in BOOLEAN_FIELDS:
        return F.when(v == "true", F.lit("True")).when(v == "false", F.lit("False")).otherwise(v)
    if field == "created_utc":
        return _epoch_text(v)
    return v


def increment_file_name(entity: str, feed: Column | str = "feed", fetched_at: Column | str = "fetched_at") -> Column:
    """'<feed>_<infix>_<stamp>.csv', or 'comments_<stamp>.csv' for comments."""
    stamp = S.increment_stamp_text(fetched_at)
    infix = ENTITIES[entity][1]
    f = F.col(feed) if isinstance(feed, str) else feed
    if infix is None:
        return F.concat(F.lit("comments_"), stamp, F.lit(".csv"))
    return F.concat(f, F.lit(f"_{infix}_"), stamp, F.lit(".csv"))


def flatten(pages: DataFrame, entity: str, by_page: bool = False) -> DataFrame:
    """Landed increment rows of one entity from its valid listing pages:
    ``file_name``, ``row_index`` and the landed text columns. With ``by_page``, the
    page's number follows the file name, so that no two pages share one."""
    fields = ENTITIES[entity][0]
    recs = records(pages.where(F.col("entity") == entity))
    cols = []
    for out, src in fields:
        if src is None:
            const = SUBMISSION_PARENT if out == "parent_id" else COMMENT_TITLE
            cols.append(F.lit(const).alias(out))
        else:
            cols.append(_field_text(F.col("rec"), src).alias(out))
    name = increment_file_name(entity)
    if by_page:
        name = F.concat(name, F.lit("@"), F.lpad(F.col("page_id").cast("string"), 19, "0"))
    return recs.select(name.alias("file_name"), "row_index", *cols)


def flatten_posts(pages: DataFrame) -> DataFrame:
    """Submission and comment rows in the shared ten-column post shape."""
    return flatten(pages, "submission").unionByName(flatten(pages, "comment"))


def field_drift(pages: DataFrame) -> DataFrame:
    """Per entity and record field: records of the entity, records having the
    field and records where it is JSON null."""
    recs = records(pages)
    totals = recs.groupBy("entity").agg(F.count(F.lit(1)).alias("records"))
    fields = (
        recs.select("entity", F.explode("rec").alias("field", "value"))
        .groupBy("entity", "field")
        .agg(F.count(F.lit(1)).alias("present"), F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
    )
    # One row per entity: four rows at most, safe to broadcast.
    return fields.join(F.broadcast(totals), "entity").select("entity", "field", "records", "present", "null_values")


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Status-200 bodies fetched more than once.

    Bodies are large, so candidates are found by a 256-bit digest first and
    only pages whose digest repeats are grouped by their exact text.
    """
    ok = pages.where(F.col("status") == 200).withColumn("_digest", F.sha2("body", 256))
    repeated = ok.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_digest")
    return (
        ok.join(repeated, "_digest", "left_semi")
        .groupBy("body")
        .agg(
            F.min("page_id").alias("first_page_id"),
            F.min_by("entity", F.col("page_id")).alias("entity"),
            F.count(F.lit(1)).alias("pages"),
            F.array_sort(F.collect_list("page_id")).alias("page_ids"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .where(F.col("pages") >= 2)
        .drop("body")
    )
