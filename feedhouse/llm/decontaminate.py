"""Find benchmark items inside documents by MinHash containment search.

An item is contained in a document if at least ``containment`` of its
distinct word shingles occur there, however long the document is. Comparing
whole-document signatures would miss a short item in a long text, so only
items are reduced to signatures: the shingles with the least hashes. Items are
partitioned by size, and each partition's signatures are long enough that a
document which contains an item must hold at least one of its signature's
shingles: missing one more than the allowed share of the largest item in the
partition. Documents that hold one are then verified by counting the item's
shingles in them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.rows import KEY, keyed, same_row

WORD = r"[\p{L}\p{M}\p{N}]+"

# Benchmark shingles up to this number are broadcast (some 100 bytes each);
# beyond it they are joined by shuffle.
BROADCAST_SHINGLES = 500_000


def words_of(text: str | Column) -> Column:
    """Lower-cased runs of letters, marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def shingles(rows: DataFrame, length: int) -> DataFrame:
    """One row per run of ``length`` consecutive words in the column
    ``words``, which is left out, with its words and their hash."""
    names = [f"w{i}" for i in range(length)]
    shifted = [F.slice("words", F.lit(i + 1), F.greatest(F.size("words") - (length - 1), F.lit(0))).alias(n) for i, n in enumerate(names)]
    kept = [c for c in rows.columns if c != "words"]
    runs = rows.select(*kept, F.explode(F.arrays_zip(*shifted)).alias("run"))
    return runs.select(*kept, F.xxhash64(*(F.col(f"run.{n}") for n in names)).alias("shingle_hash"), F.col("run").alias("run"))


def _sized(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_SHINGLES else df


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Pairs (doc_id, item_id) of documents and the items they contain, with
    ``shared``, the number of the item's distinct shingles found, and
    ``containment``, their share.

    Words are compared without case and punctuation. An item of fewer words
    than a shingle counts as one shingle of its length. Null and wordless
    texts and items match nothing. Repeated rows and repeated items give one
    pair; items that share an id but not the text are judged one by one, and
    the pair has the best match. Other columns are left out.
    """
    rows = keyed(docs, doc_id, text)
    parts = items.select(F.col(f"`{item_id}`").alias("item_id"), words_of(F.col(f"`{text}`")).alias("words"))
    parts = parts.where(F.size("words") > 0).withColumn("item_hash", F.xxhash64("words")).distinct()
    length = F.least(F.size("words"), F.lit(shingle_words))
    found = None
    for (n,) in parts.select(length).distinct().collect():  # at most ``shingle_words`` values, usually one
        pairs = _contained(rows, parts.where(length == n), n, containment)
        found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        found = _contained(rows, parts, shingle_words, containment)
    return found.groupBy(F.col("row_id").alias("doc_id"), "item_id").agg(
        F.max("shared").alias("shared"), F.max("containment").alias("containment")
    )


def _contained(rows: DataFrame, items: DataFrame, length: int, containment: float) -> DataFrame:
    item = ["item_id", "item_hash"]
    of_items = shingles(items, length).distinct()
    hashes = of_items.groupBy(*item).agg(F.array_sort(F.collect_set("shingle_hash")).alias("hashes"))
    size = F.size("hashes")
    largest = F.pow(F.lit(2.0), F.floor(F.log2(size)) + 1) - 1  # in the item's size partition
    signature = F.floor(largest * (1 - containment) + 1e-9) + 1
    signatures = hashes.select(*item, F.explode(F.slice("hashes", F.lit(1), signature.cast("int"))).alias("shingle_hash"))
    total = of_items.count()

    texts = rows.withColumn("words", words_of("text")).drop("text")
    candidates = (
        shingles(texts, length).drop("run").join(_sized(signatures, total), "shingle_hash").select(*KEY, *item).distinct()
    )
    suspects = candidates.select(*KEY).distinct()
    suspect_texts = rows.join(suspects, same_row(rows, suspects), "left_semi").withColumn("words", words_of("text")).drop("text")
    shared = (
        shingles(suspect_texts, length)
        .join(_sized(of_items, total), ["shingle_hash", "run"])
        .select(*KEY, *item, "run")
        .distinct()
        .groupBy(*KEY, *item)
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sizes = of_items.groupBy(*item).agg(F.count(F.lit(1)).alias("size"))
    return (
        shared.join(_sized(sizes, total), item)
        .withColumn("containment", F.col("shared") / F.col("size"))
        .where(F.col("containment") >= containment)
        .select("row_id", "item_id", "shared", "containment")
    )
