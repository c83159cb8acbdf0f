"""Fetched listing pages through the whole warehouse, and what they say about communities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.staging import stage_posts
from feedhouse.plans import loads
from feedhouse.plans.audiences import first_row
from feedhouse.plans.fact_batches import number_posts
from feedhouse.plans.reports import real_author
from feedhouse.sources import listings
from feedhouse.sources.increments import read_written_increments, write_increments
from feedhouse.sources.warehouse import Warehouse


def load_pages(wh: Warehouse, pages: DataFrame, folder: str, as_of: date | None = None) -> DataFrame:
    """Land listing pages as CSV increments in ``folder``, one for each page, load them
    into both dimensions, the post fact and the author dimension, and return the
    new facts.

    Pages that can't be flattened go to ``<folder>/quarantine``. Increments are told
    apart by page, so pages fetched in the same second don't pass for one file that
    landed twice; of equal names, that of the larger page counts as the later one.
    """
    listings.quarantine_pages(pages).write.parquet(f"{folder}/quarantine")
    landed = {}
    for entity in ("user", "community", "submission", "comment"):
        kind = "post" if entity in ("submission", "comment") else entity
        write_increments(listings.flatten(pages, entity, by_page=True), f"{folder}/{entity}", kind)
        landed[entity] = read_written_increments(wh.spark, f"{folder}/{entity}", kind)
    loads.load_user_dimension(wh, landed["user"], as_of)
    loads.load_community_dimension(wh, landed["community"], as_of)
    staged = wh.replace("stg_post", stage_posts(landed["submission"].unionByName(landed["comment"])))
    last = wh.table("post_fact").agg(F.max("seq_id")).first()[0] or 0
    wh.append("post_fact", number_posts(staged, last))
    wh.log_files(staged, "post_fact")
    loads.load_author_dimension(wh)
    return wh.table("post_fact").where(F.col("seq_id") > last)


def community_activity(facts: DataFrame, user_dim: DataFrame, community_dim: DataFrame) -> DataFrame:
    """Submissions, comments, score and authors per community and day, with how many
    of the authors are known users and what the community is called."""
    users = user_dim.select(F.col("user_name").alias("author"), F.lit(True).alias("known")).distinct()
    dated = facts.where(F.col("subreddit_id").isNotNull() & F.col("created_date").isNotNull())
    submission = F.coalesce(F.col("parent_id") == listings.SUBMISSION_PARENT, F.lit(False))
    by_author = dated.groupBy("subreddit_id", "created_date", real_author().alias("author")).agg(
        F.count_if(submission).alias("submissions"), F.count_if(~submission).alias("comments"), F.sum("score").alias("score")
    )
    counts = by_author.join(users, "author", "left").groupBy("subreddit_id", "created_date").agg(
        F.sum("submissions").alias("submissions"),
        F.sum("comments").alias("comments"),
        F.coalesce(F.sum("score"), F.lit(0)).alias("total_score"),
        F.count("author").alias("authors"),
        F.count_if("known").alias("known_authors"),
    )
    named = first_row(community_dim, "id_name", F.desc_nulls_last("updated_date"), F.desc_nulls_last("subscribers"), F.asc_nulls_last("subreddit_name"))
    named = named.select(F.col("id_name").alias("subreddit_id"), F.col("subreddit_name").alias("community_name"), "subscribers")
    return counts.join(named, "subreddit_id", "left").select(
        "subreddit_id", "created_date", "community_name", "subscribers", "submissions", "comments", "total_score", "authors", "known_authors"
    )
