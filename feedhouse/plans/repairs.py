"""Repairs of warehouse tables that faulty or repeated loads have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.ordered import running_total
from feedhouse.schemas import POST_FACT_COLUMNS, POST_FACT_SCHEMA
from feedhouse.sources.warehouse import Warehouse

REMOVED = "removed_post_fact"
KEYS_A_PART = 1 << 20


def drop_repeated_facts(wh: Warehouse, posts: DataFrame) -> DataFrame:
    """Remove the repeats that reruns of an append-only load left in ``post_fact``,
    and return the repaired fact.

    ``posts`` has one typed row per landed post. Of facts that differ in their key
    only, as many stay as there are such posts, those with the smallest keys; if no
    such post has landed, all stay. Equal posts from different files thus remain
    separate observations. Removed facts go to the table ``removed_post_fact``, under
    the name of their ``repair``. A repair that stopped leaves the fact as it was and
    is finished by calling it again; one without repeats writes nothing to either table.
    """
    values = [c for c in POST_FACT_COLUMNS if c != "seq_id"]
    types = {f.name: f.dataType for f in POST_FACT_SCHEMA}
    facts = wh.table("post_fact").select(*POST_FACT_COLUMNS)
    landed = posts.select(*(F.col(c).cast(types[c]) for c in values))
    # Facts are compared by a digest of their values, so that only keys and digests are
    # shuffled to number them, and whole facts once.
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)), 1, 16).alias("alike")
    keys = facts.select(digest, "seq_id")
    both = keys.select("alike", F.lit(1).alias("fact"), F.lit(0).alias("post")).unionByName(
        landed.select(digest, F.lit(0).alias("fact"), F.lit(1).alias("post"))
    )
    repeated = both.groupBy("alike").agg(F.sum("fact").alias("facts"), F.sum("post").alias("allowed"))
    repeated = repeated.where((F.col("allowed") > 0) & (F.col("facts") > F.col("allowed"))).drop("facts")
    doubtful = keys.join(repeated, "alike").withColumns({"part": F.floor(F.col("seq_id") / KEYS_A_PART), "one": F.lit(1)})
    numbered = running_total(doubtful, ["alike"], ["seq_id"], "part", "one", "place")
    stays = F.col("place") <= F.col("allowed")
    surplus = numbered.groupBy("alike", "seq_id").agg(F.count_if(stays).alias("kept"), F.count_if(~stays).alias("gone")).where(F.col("gone") > 0)
    marked = facts.withColumn("alike", digest).join(surplus, ["alike", "seq_id"], "left")
    marked = wh.replace("stg_post_repeats", marked.select(*POST_FACT_COLUMNS, "kept", "gone"))
    # Facts with the same key too are the same row; some of these copies may stay.
    copies = marked.where(F.col("kept") > 0).distinct()

    def repeat(times: str) -> DataFrame:
        return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select(*POST_FACT_COLUMNS)

    removed = marked.where(F.col("kept") == 0).select(*POST_FACT_COLUMNS).unionByName(repeat("gone"))

    # the same name again if an earlier repair stopped after keeping the removed facts
    hashes = F.sum(F.xxhash64(*POST_FACT_COLUMNS).cast("decimal(38,0)"))
    count, total = removed.agg(F.count(F.lit(1)), hashes).first()
    if count == 0:
        return wh.table("post_fact")
    repair = f"{marked.count()}-{count}-{total}"
    if not wh.exists(REMOVED) or wh.table(REMOVED).where(F.col("repair") == repair).isEmpty():
        wh.append(REMOVED, removed.withColumn("repair", F.lit(repair)))
    return wh.publish("post_fact", marked.where(F.col("gone").isNull()).select(*POST_FACT_COLUMNS).unionByName(repeat("kept")))
