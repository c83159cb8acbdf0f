"""The best documents for each of a set of queries, by the words they share.

A document's score for a query is the sum, over the query's words, of a weight
that is higher for rare words times the word's impact in the document. Impacts
grow with a word's occurrences, ever slower, and shrink with the document's
length (the BM25 formula, in integers).

That is an inner product, and the largest ones are found without computing all.
Documents become vectors of impacts, scaled so that weights count half on either
side, ordered by length and cut into buckets. A query skips a bucket whose longest
vector can't reach its k-th best score so far (Cauchy-Schwarz). Inside a bucket, the
query's heaviest coordinates are added up. What the others can add is bounded by
the same inequality and by the bucket's largest impact of each word. What may still
be good enough is scored exactly, in integers.

Documents are read once for each block of queries, then only their counts of the
queries' words. No step needs all documents of a word or query in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from feedhouse.llm.batches import add_columns, map_batches
from feedhouse.llm.word_hashes import words_of_texts
from feedhouse.session import run_folder

# Share of a document's relative length in its divisor, in percent, and how soon
# more occurrences stop to matter, in tenths (0.9 and 0.8 as BM25's b and k1).
LENGTH_SHARE, SATURATION = 90, 8

# Distinct words that one block of queries has at most, but for a single longer query.
BLOCK_WORDS = 1 << 20
BUCKET = 2048
# Share of a query's squared length that its heaviest coordinates make up.
FOCUS = 0.9

# Words are runs of ASCII letters, digits and bytes of other characters.
NO_TERM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _texts(column: pa.Array) -> list[bytes]:
    return [(t or b"").lower() for t in column.cast(pa.binary()).to_pylist()]


def _with_terms(queries: DataFrame, text: str) -> DataFrame:
    """Add ``terms``, the hashes of each query's distinct words."""

    def start():
        def work(column: pa.Array):
            out = []
            for count, first, hashes in words_of_texts(_texts(column), NO_TERM):
                out += [np.unique(hashes[first[i] : first[i + 1]]).view(np.int64).tolist() for i in range(count)]
            return [out]

        return work

    return add_columns(queries, text, [T.StructField("terms", T.ArrayType(T.LongType(), False), False)], start)


def _count_words(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, the number of words, and which words of the sorted hashes
    ``vocabulary`` occur how often."""
    numbers = T.ArrayType(T.IntegerType(), False)
    fields = [T.StructField("n_words", T.LongType(), False), T.StructField("terms", numbers, False), T.StructField("counts", numbers, False)]

    def start():
        def work(column: pa.Array):
            sizes, ends, terms, counts = [], [np.zeros(1, np.int64)], [], []
            for count, first, hashes in words_of_texts(_texts(column), NO_TERM):
                owner = np.repeat(np.arange(count), np.diff(first))
                at = np.searchsorted(vocabulary, hashes)
                known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes
                pairs, times = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
                sizes.append(np.diff(first))
                ends.append(ends[-1][-1] + np.searchsorted(pairs, np.arange(1, count + 1) * len(vocabulary)))
                terms.append(pairs % len(vocabulary))
                counts.append(times)
            places = pa.array(np.concatenate(ends).astype(np.int32))
            lists = [pa.ListArray.from_arrays(places, pa.array(np.concatenate([np.empty(0, np.int64), *x]).astype(np.int32))) for x in (terms, counts)]
            return [np.concatenate([np.empty(0, np.int64), *sizes]), *lists]

        return work

    return add_columns(docs, "text", fields, start).drop("text")


@dataclass
class Queries:
    """A block of queries: the words of each as places in the vocabulary, the
    heaviest first, and the weight of each word."""

    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    words: int

    def __post_init__(self):
        self.terms = [t[np.argsort(-self.weights[t], kind="stable")] for t in self.terms]
        self.terms = [t[self.weights[t] > 0] for t in self.terms]
        self.lengths = np.sqrt([self.weights[t].sum(dtype=float) for t in self.terms])
        self.focus = []
        for terms, length in zip(self.terms, self.lengths):
            held = np.cumsum(self.weights[terms], dtype=float)
            self.focus.append(int(np.searchsorted(held, FOCUS * length**2)) + 1)

    def impacts(self, n_words: np.ndarray, counts: np.ndarray, owner: np.ndarray) -> np.ndarray:
        # Python's integers, as the product may exceed 64 bits in a large corpus.
        known, at = np.unique(n_words, return_inverse=True)
        divisor = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * self.documents // self.words for n in known.tolist()], np.int64)[at]
        return 10**9 * counts // (1000 * counts + SATURATION * divisor[owner])


def search_bucket(
    queries: Queries, best: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the documents of a bucket that are among its best so far,
    and their scores. ``best`` has each query's highest scores up to now, in
    ascending order, and takes up the new ones.

    Document ``i`` has the coordinates ``ends[i]`` to ``ends[i + 1]`` of ``terms``
    and ``impacts``, and its scaled vector the length ``lengths[i]``.
    """
    owner = np.repeat(np.arange(len(lengths)), np.diff(ends))
    by_term = np.argsort(terms, kind="stable")
    lists = np.searchsorted(terms[by_term], np.arange(len(queries.weights) + 1))
    owner_of, impact_of = owner[by_term], impacts[by_term].astype(float)
    squares, peaks, held = lengths**2, np.zeros(len(queries.weights)), np.flatnonzero(np.diff(lists))
    peaks[held] = np.maximum.reduceat(impact_of, lists[held])  # of each word in this bucket
    slack = 1 + 1e-9  # bounds are floats, scores aren't
    for q in np.flatnonzero(queries.lengths * lengths.max() * slack >= best[:, 0]).tolist():
        chosen, rest = queries.terms[q][: queries.focus[q]], queries.terms[q][queries.focus[q] :]
        places = np.concatenate([np.arange(lists[t], lists[t + 1]) for t in chosen]) if len(chosen) else np.empty(0, np.int64)
        weight = np.repeat(queries.weights[chosen], lists[chosen + 1] - lists[chosen])
        part = np.bincount(owner_of[places], weight * impact_of[places], len(lengths))
        used = np.bincount(owner_of[places], weight * impact_of[places] ** 2, len(lengths))
        left = np.sqrt(np.maximum(squares * slack - used, 0)) * np.sqrt(queries.weights[rest].sum(dtype=float))
        left = np.minimum(left, (queries.weights[rest] * peaks[rest]).sum())
        good = np.flatnonzero((part + left) * slack >= best[q, 0])
        if not len(good):
            continue
        inside = np.zeros(len(queries.weights), np.int64)
        inside[queries.terms[q]] = queries.weights[queries.terms[q]]
        size = ends[good + 1] - ends[good]
        cut = np.cumsum(size) - size
        coordinates = np.repeat(ends[good] - cut, size) + np.arange(size.sum())
        scores = np.add.reduceat(inside[terms[coordinates]] * impacts[coordinates], cut)
        best[q] = np.sort(np.concatenate([best[q], scores]))[-best.shape[1] :]
        best[q, 0] = max(best[q, 0], 1)
        among = scores >= best[q, 0]
        if among.any():
            yield q, good[among], scores[among]


def _search(counted: DataFrame, queries: Queries, ids: pa.Array, id_type: T.DataType, k: int) -> DataFrame:
    """Candidates for the ``k`` best documents of each query: those of each task."""
    doc_type = counted.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item_id", id_type), T.StructField("doc_id", doc_type), T.StructField("score", T.LongType())])

    def run(batches):
        best = np.zeros((len(queries.terms), k), np.int64)
        best[:, 0] = 1
        for batch in batches:
            ends = batch.column(2).offsets.to_numpy().astype(np.int64)
            start, ends = ends[0], ends - ends[0]
            terms = batch.column(2).values.to_numpy()[start : start + ends[-1]]
            counts = batch.column(3).values.to_numpy()[start : start + ends[-1]].astype(np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            impacts = queries.impacts(batch.column(1).to_numpy(), counts, owner)
            lengths = np.sqrt(np.bincount(owner, queries.weights[terms] * impacts.astype(float) ** 2, batch.num_rows))
            order = np.argsort(-lengths)
            for at in range(0, batch.num_rows, BUCKET):
                bucket = order[at : at + BUCKET]
                size = np.diff(ends)[bucket]
                own = np.concatenate([[0], np.cumsum(size)])
                places = np.repeat(ends[bucket] - own[:-1], size) + np.arange(own[-1])
                for q, found, scores in search_bucket(queries, best, own, terms[places], impacts[places], lengths[bucket]):
                    which = pa.array(np.full(len(found), q, np.int32))
                    documents = batch.column(0).take(pa.array(bucket[found]))
                    yield pa.RecordBatch.from_arrays([which, ids.take(which), documents, pa.array(scores)], names=schema.names)

    return map_batches(counted.select("doc_id", "n_words", "terms", "counts").where(F.size("terms") > 0), run, schema)


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` documents with
    the highest scores above 0 for each row of ``queries``, or all if there are
    fewer. Equal scores are ranked by ``doc_id``, null last.

    Words are runs of ASCII letters and digits and other characters beyond ASCII;
    A-Z are lower-cased. Null, empty and wordless texts count for nothing and are
    never found; a query without words finds nothing. Repeated rows are
    documents, or queries, of their own. Empty tables give an empty result.
    Other columns are left out. Texts are read whole.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "lexical-search")
    _with_terms(queries.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text")), "text").drop("text").write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_WORDS + 1
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).collect()
        ids = pa.array([r["item_id"] for r in rows], to_arrow_type(asked.schema["item_id"].dataType))
        hashes = [np.array(r["terms"], np.int64).view(np.uint64) for r in rows]
        vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *hashes]))
        _count_words(texts, vocabulary).write.parquet(f"{folder}/counted-{block}")
        counted = spark.read.parquet(f"{folder}/counted-{block}")
        documents, words = counted.agg(F.count(F.when(F.col("n_words") > 0, 1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
        weights = np.zeros(len(vocabulary), np.int64)
        for term, value in holding.select("term", weight).collect():
            weights[term] = value
        asks = Queries([np.searchsorted(vocabulary, h) for h in hashes], weights, documents, words)
        found.append(_search(counted, asks, ids, asked.schema["item_id"].dataType, k).withColumn("block", F.lit(block)))
    candidates = found[0]
    for other in found[1:]:
        candidates = candidates.unionByName(other)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
