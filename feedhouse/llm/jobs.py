"""The text operators applied to a table folder with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm import (
    bpe_codec,
    byte_model,
    decontaminate,
    lexical_search,
    license_scan,
    periodic_runs,
    repeats,
    simhash,
    token_counts,
    top_k,
    toxicity,
    url_filter,
    warc,
)
from feedhouse.session import run_folder
from feedhouse.sources.tables import read_table

CONTEXT_TOKENS = 2048


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text
    that they decode to, for comparison between tokenizer versions."""
    docs = bpe_codec.encode(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    return bpe_codec.decode(docs).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the
    context of ``CONTEXT_TOKENS``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of 3-word
    shingles that differ in at most 2 bits."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, limit=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or
    more that occur anywhere else."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"), window=35)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def scan_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document: how often the phrases
    occur and where, and the labels of all that was found."""
    found = license_scan.scan_licenses(read_table(spark, root, "documents"))
    phrases = F.filter("spans", lambda s: s["exact"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(phrases, lambda s: s["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )


def benchmark_items_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items of which at least 80 % of the 5-word shingles occur in
    a document."""
    return decontaminate.contained_items(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), shingle_words=5, containment=0.8
    )


def judge_page_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or by the
    standing of its host in the link graph."""
    return url_filter.judge_pages(read_table(spark, root, "pages"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors most like each of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return top_k.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model and word-frequency scores of every document, learned from
    all but a seventh of them, which is held out to judge the model."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return byte_model.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. A fifth of the labels is held out of the
    training, to judge the classifier."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model, column="score").drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, each larger payload once, and report from the archives
    what became of it: its size and digest, and the page that holds its payload."""
    folder = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), f"{folder}/warc", least_bytes=1000)
    warc.read_archives(spark, f"{folder}/warc", payloads=False).write.parquet(f"{folder}/index")
    found = warc.resolve_revisits(spark.read.parquet(f"{folder}/index"))
    page = {"page_id": F.col("key").cast("long"), "refers_to": F.col("original_key").cast("long")}
    return found.withColumns(page).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """How often stretches of ``docs`` repeat over and over, the longest such run,
    and digests of all runs and of the texts without the repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"), repeats=4, least=6)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed")
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    listed = F.when(F.col("n_runs") > 0, F.concat(F.array_join("lines", "\n"), F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id",
        "n_runs",
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item, rare words
    counting most."""
    return lexical_search.best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)
