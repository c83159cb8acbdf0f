"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set where more than half of the hashes
of a text's word shingles have it set. Documents whose fingerprints differ
in few bits are linked, and links join documents into groups.

Fingerprints are cut into one block of bits more than the limit, so two that are
linked agree in a whole block at least. Each distinct fingerprint goes to one
bucket for every block, keyed by as many of its bits as leave some thousand
fingerprints together. There, a Gray-order hierarchical index finds the links.
Where many fingerprints agree in a block, as those of texts made from one template
may, their bucket is cut up: they meet again in smaller ones, keyed by all but
``limit`` of their eight bytes, which hold 65,536 at most for two bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.llm.batches import add_columns, map_batches
from feedhouse.operators.graph import connected_components
from feedhouse.session import checkpoint_root

SEED = 42
FANOUT = 8
BUCKET, LARGEST_BUCKET = 2048, 1 << 14
QUERY_BLOCK = 4096
SHINGLE_BLOCK = 100_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text: A-Z lower-cased, words split at ASCII
    white space, each shingle's words joined by a space. A text of fewer
    words is one shingle; without words the fingerprint is zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    bits = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_digest, b" ".join
    for at in range(0, n, SHINGLE_BLOCK):
        block = words[at : min(at + SHINGLE_BLOCK, n) + shingle_words - 1]
        shingles = map(join, zip(*(block[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [join(words)]
        raw = b"".join([digest(s, SEED) for s in shingles])
        bits += np.unpackbits(np.frombuffer(raw, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big")


def add_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = 3, column: str = "fingerprint") -> DataFrame:
    """Add the SimHash fingerprint of each whole text as a signed 64-bit
    integer; a null text counts as empty."""

    def start():
        def work(texts: pa.Array):
            values = [fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
            return [pa.array(np.array(values, np.uint64).view(np.int64))]

        return work

    return add_columns(df, text, [T.StructField(column, T.LongType(), False)], start)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, in which neighbours
    differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under a tree of shared bit patterns.

    Each node covers up to ``FANOUT`` nodes (at the bottom, fingerprints) that
    follow each other in Gray order, and holds the bits in which they all
    agree as a mask and a pattern. Bits that an upper node holds are taken out
    of those below it, so that a search adds up differences on its way down
    and drops a whole group as soon as they exceed the limit.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        levels = [(np.full(len(codes), ~np.uint64(0)), self.codes)]
        while len(levels[-1][0]) > FANOUT:
            mask, pattern = levels[-1]
            starts = np.arange(0, len(mask), FANOUT)
            same = np.bitwise_and.reduceat(mask, starts)
            same &= ~(np.bitwise_or.reduceat(pattern, starts) ^ np.bitwise_and.reduceat(pattern, starts))
            levels.append((same, pattern[starts] & same))
            held = np.repeat(same, FANOUT)[: len(mask)]
            levels[-2] = (mask & ~held, pattern & ~held)
        self.levels = levels[::-1]

    def links(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Places i < j of all pairs that differ in at most ``limit`` bits."""
        found = [(np.empty(0, np.int64),) * 2]
        for at in range(0, len(self.codes), QUERY_BLOCK):
            queries = np.arange(at, min(at + QUERY_BLOCK, len(self.codes)))
            top = len(self.levels[0][0])
            query, node = np.repeat(queries, top), np.tile(np.arange(top), len(queries))
            apart = np.zeros(len(query), np.uint8)
            for depth, (mask, pattern) in enumerate(self.levels):
                if depth:
                    query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    inside = node < len(mask)
                    query, node, apart = query[inside], node[inside], apart[inside]
                apart = apart + np.bitwise_count((self.codes[query] & mask[node]) ^ pattern[node])
                near = apart <= limit
                query, node, apart = query[near], node[near], apart[near]
            found.append((query[query < node], node[query < node]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def spanning_links(codes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of near codes connect in a bucket:
    at most one fewer than its codes."""
    index = GrayIndex(codes.view(np.uint64))
    signed = index.codes.view(np.int64).tolist()
    parent, out = list(range(len(signed))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, j in zip(*(x.tolist() for x in index.links(limit))):
        a, b = root(i), root(j)
        if a != b:
            parent[b] = a
            out.append((signed[i], signed[j]))
    return out


def _mask(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def _in_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint once for each mask, with the bits that it leaves of it."""
    keys = (F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(_mask(m)).alias("bits")) for i, m in enumerate(masks))
    return fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")


def block_masks(count: int, limit: int) -> list[int]:
    """The leading bits of each of ``limit + 1`` blocks, as many as cut ``count``
    random fingerprints into buckets of about ``BUCKET``."""
    edges = [64 * i // (limit + 1) for i in range(limit + 2)]
    wanted = max(1, count // BUCKET).bit_length() - 1
    masks = [sum(1 << (63 - bit) for bit in range(a, min(b, a + wanted))) for a, b in zip(edges, edges[1:])]
    return masks if wanted else [0]


def fingerprint_links(fingerprints: DataFrame, limit: int = 2) -> DataFrame:
    """Links (a, b) between distinct values of the column ``fingerprint``
    that differ in at most ``limit`` bits: enough of them to connect every
    group that such links form."""
    blocks = _in_buckets(fingerprints, block_masks(fingerprints.count(), limit))
    sizes = blocks.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("size"))
    crowded = sizes.where(F.col("size") > LARGEST_BUCKET).select("mask", "bits")
    crowd = blocks.join(crowded, ["mask", "bits"], "left_semi").select("fingerprint").distinct()
    smaller = _in_buckets(crowd, [sum(0xFF << (8 * byte) for byte in chosen) for chosen in combinations(range(8), 8 - limit)])
    parted = blocks.join(crowded, ["mask", "bits"], "left_anti").unionByName(smaller.withColumn("mask", -1 - F.col("mask")))
    buckets = parted.groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("codes")).where(F.size("codes") > 1).select("codes")

    def search(batches):
        for batch in batches:
            for codes in batch.column(0):
                pairs = spanning_links(codes.values.to_numpy(), limit)
                a, b = zip(*pairs) if pairs else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return map_batches(buckets, search, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, limit: int = 2
) -> DataFrame:
    """One row per row of ``docs``: its ``doc_id``, ``fingerprint`` and
    ``component_id``, the smallest id among the documents that links between
    fingerprints of at most ``limit`` differing bits connect it with, itself
    included.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows stay and share a component; a null id is never a component's
    smallest unless all its ids are null. Other columns are left out.
    """
    prints = add_fingerprints(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), "text", shingle_words).drop("text")
    checkpoint_root(docs.sparkSession)
    prints = prints.checkpoint()  # small, and read several times
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct, limit))
    members = distinct.join(groups, distinct["fingerprint"] == groups["node"]).select("label", "fingerprint", "first_id")
    smallest = members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "label").select("fingerprint", "component_id")
    alone = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left_anti").select(
        "fingerprint", F.col("first_id").alias("component_id")
    )
    return prints.join(linked.unionByName(alone), "fingerprint").select("doc_id", "fingerprint", "component_id")
