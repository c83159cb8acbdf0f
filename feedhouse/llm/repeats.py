"""Remove passages that occur more than once in a corpus.

A window of ``window`` consecutive words is repeated if the same words occur
at any other place, in the same document or another. Repeats are found in
two steps. Each window has one anchor: of the runs of ``SEED_WORDS``
words inside it, the one with the least hash (winnowing), so equal windows
have equal anchors and about one place in thirteen carries one. Joining
documents on anchors leaves those that occur elsewhere. Only windows with such
an anchor can be repeated; these are hashed whole and counted over the corpus.
The union of those counted more than once are the maximal repeats of at least
``window`` words, and their words are removed.

Words are compared by 64-bit hashes of whole windows. Counts are combined
before every shuffle and joins leave hot keys to adaptive execution, which
splits them: no task sees all places of a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.llm.batches import add_columns, expand_rows
from feedhouse.llm.rows import KEY, attach, keyed, same_row
from feedhouse.llm.word_hashes import runs, words

SEED_WORDS = 10


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text's words the place of its anchor, and the
    anchor hashes by place."""
    seeds = runs(hashes, min(SEED_WORDS, window))
    span = window - min(SEED_WORDS, window) + 1
    if len(seeds) < span:
        return np.empty(0, np.int64), seeds
    around = np.lib.stride_tricks.sliding_window_view(seeds, span)
    return around.argmin(axis=1) + np.arange(len(around)), seeds


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` with the texts compressed, since a shuffle of whole texts is
    most of what this job writes to disk."""

    def start():
        pack = zstandard.ZstdCompressor().compress
        return lambda texts: [[pack(t) for t in texts.cast(pa.binary()).to_pylist()]]

    return add_columns(rows, "text", [T.StructField("packed", T.BinaryType(), False)], start).drop("text")


def _texts(packed: pa.Array) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(p) for p in packed.to_pylist()]


def _flat(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[int], list[pa.Array]]:
    """Counts by document, and the hashes and places of all."""
    hashes = np.concatenate([np.empty(0, np.uint64), *(p[0] for p in parts)])
    places = np.concatenate([np.empty(0, np.int64), *(p[1] for p in parts)])
    return [len(p[0]) for p in parts], [pa.array(hashes.view(np.int64)), pa.array(places.astype(np.int32))]


def _places(name: str) -> list[T.StructField]:
    return [T.StructField(name, T.LongType(), False), T.StructField("place", T.IntegerType(), False)]


def _seen_again(places: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in more than one row, as one array of
    places for each document."""
    # Joined on another value than the counts are grouped by, so that both sides
    # are shuffled for the join and Spark can split a hot key's rows over tasks.
    other = F.col(key).bitwiseXOR(F.lit(1)).alias("other")
    again = places.groupBy(key).agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1).select(other)
    # The place and the 32 bits of the row hash travel as one number.
    spot = (F.shiftleft(F.col("row_hash").cast("long"), 32) + F.col("place")).alias("spot")
    found = places.select("row_id", spot, other).join(again, "other", "left_semi")
    row_hash, place = F.shiftright("spot", 32).cast("int"), F.col("spot").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    return found.groupBy("row_id", row_hash.alias("row_hash")).agg(F.collect_set(place).alias("places"))


def repeated_windows(rows: DataFrame, packed: DataFrame, window: int) -> DataFrame:
    """For each keyed document with repeats, the places where they start;
    ``packed`` are the same rows with compressed texts."""

    def anchor_places():
        def work(texts: pa.Array):
            out = []
            for text in texts.cast(pa.binary()).to_pylist():
                chosen, seeds = anchors(words(text)[2], window)
                chosen = np.unique(chosen)
                out.append((seeds[chosen], chosen))
            return _flat(out)

        return work

    def extended():
        def work(texts: pa.Array, row: pa.Array, places: pa.Array):
            out = []
            for text, known in zip(_texts(texts), places):
                hashes = words(text)[2]
                chosen, seeds = anchors(hashes, window)
                again = np.zeros(len(seeds), bool)
                again[known.values.to_numpy()] = True
                starts = np.flatnonzero(again[chosen])
                out.append((runs(hashes, window)[starts], starts))
            return _flat(out)

        return work

    seeds = expand_rows(rows.drop("row"), ["text"], _places("seed"), anchor_places)
    candidates = _seen_again(seeds, "seed")
    texts = packed.join(candidates, same_row(packed, candidates)).select(*(packed[c] for c in packed.columns), candidates["places"])
    # ``row`` isn't needed here, but with it the texts are shuffled just as for
    # the cut below, and Spark does that once for both.
    return _seen_again(expand_rows(texts, ["packed", "row", "places"], _places("words_hash"), extended), "words_hash")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``removed`` (the repeats as word numbers, from
    the first to the one after the last) and ``kept`` (the other words, joined
    by one space). A null text becomes an empty one.

    Words are runs of anything but ASCII white space. Texts shorter than the
    window have no repeats. Every place of a repeated window loses its words,
    the first one too; repeated rows count as documents of their own, so
    copies of a text remove each other's words. Other columns pass through;
    those named like a new one are replaced.
    """
    rows = keyed(docs, doc_id, text, others=True)
    # A 32-bit hash, as it travels with every place: texts that share an id, or have
    # none, and this hash too are taken for one.
    rows = rows.withColumn("row_hash", F.hash("text"))
    packed = _packed(rows)
    found = attach(packed, repeated_windows(rows, packed, window))

    def cut():
        def work(both: pa.Array):
            counts, spans, kept = [], [], []
            whole = _texts(both.field("packed"))
            for text, places in zip(whole, both.field("places")):
                split = text.split()
                marks = np.zeros(len(split) + 1, np.int64)
                if places.is_valid:
                    at = places.values.to_numpy()
                    np.add.at(marks, at, 1)
                    np.add.at(marks, at + window, -1)
                covered = np.concatenate([[0], np.cumsum(marks)[:-1] > 0, [0]]).astype(np.int8)
                edges = np.flatnonzero(np.diff(covered)).tolist()
                out, last = [], 0
                for a, b in zip(edges[::2], edges[1::2]):
                    out += split[last:a]
                    last = b
                counts.append(len(split))
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(b" ".join(out + split[last:]))
            return [pa.array(whole, pa.binary()).cast(pa.string()), counts, spans, pa.array(kept, pa.binary()).cast(pa.string())]

        return work

    span = T.StructType([T.StructField("start", T.IntegerType(), False), T.StructField("end", T.IntegerType(), False)])
    fields = [
        T.StructField("whole", T.StringType(), False),
        T.StructField("n_words", T.LongType(), False),
        T.StructField("removed", T.ArrayType(span, False), False),
        T.StructField("kept", T.StringType(), False),
    ]
    both = found.select("row", F.struct("packed", "places").alias("both"))
    new = [f.name for f in fields[1:]]
    columns = [F.col("whole").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in new]
    return add_columns(both, "both", fields, cut).select(*columns, *new)
