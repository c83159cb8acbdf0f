"""Turn raw documents into tokens for training, in five stages.

Toxic documents go, one document of each group of near copies stays, passages
that repeat across documents are cut, documents that hold benchmark items go,
and what is left is tokenised. Each stage works on what the one before it kept,
written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedhouse.llm import bpe_codec, decontaminate, repeats, simhash, toxicity
from feedhouse.session import run_folder
from feedhouse.sources.tables import read_table


def new_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as keep it apart from df's columns."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold, learned from the
    labels in the table folder."""
    score = new_name(docs, "toxicity")
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, column=score).where(F.col(score) < 0.5).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest
    id, or without an id if none has one. Documents that share an id but not
    the text are told apart."""
    row, place, text_hash = new_name(docs, "row"), new_name(docs, "place"), F.xxhash64("text")
    # in this order, rows without an id come last
    named = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), text_hash.alias("text_hash"))
    groups = simhash.near_duplicates(docs.select(named.alias(row), "text"), doc_id=row, shingle_words=3, limit=2)
    first = groups.where(F.col("component_id") == F.col("doc_id")).select("doc_id.id", "doc_id.text_hash").distinct()
    return (
        docs.withColumn(row, text_hash)
        .join(first, F.col(row).eqNullSafe(first["text_hash"]) & docs["doc_id"].eqNullSafe(first["id"]), "left_semi")
        .withColumn(place, F.row_number().over(Window.partitionBy("doc_id", row).orderBy(row)))
        .where(F.col(place) == 1)
        .select(docs.columns)
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur anywhere
    else. Texts that lose nothing keep their white space."""
    empty = new_name(docs, "no_text")
    others = F.struct(*(c for c in docs.columns if c != "text"), F.col("text").isNull().alias(empty)).alias("document")
    found = repeats.remove_repeats(docs.select("doc_id", "text", others), window=35)
    text = F.when(F.size("removed") > 0, F.col("kept")).when(~F.col(f"document.{empty}"), F.col("text"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.select(*((changed[c] if c in changed else F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Documents that share an id, or
    have none, are judged one by one."""
    row = new_name(docs, "row")
    named = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    found = decontaminate.contained_items(named, read_table(spark, sf_dir, "benchmark"), doc_id=row, shingle_words=5, containment=0.8)
    held = found.select(F.col("doc_id").alias(row)).distinct()
    return named.join(held, row, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, packed as little-endian unsigned
    32-bit integers, and the number of tokens."""
    return bpe_codec.encode(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a table folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
