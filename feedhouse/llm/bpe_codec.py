"""Byte-pair encoding and decoding of whole texts.

A word is held as a contiguous array of part boundaries with the merge rank
of each adjacent pair beside it. The smallest rank is found by a scan, its
boundary deleted and the two neighbouring ranks refreshed, until no pair can
merge. That is fast for the short words that texts consist of; a word of
more than ``LONG_WORD`` symbols takes the heap of :mod:`token_counts`, which
makes the same merges without rescanning.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedhouse.llm.batches import add_columns
from feedhouse.llm.token_counts import heap_bounds
from feedhouse.llm.word_bpe import ChunkCache, Vocabulary, chunks, read_definition, vocabulary

LONG_WORD = 400
NEVER = 1 << 60


def merged_bounds(word: str, vocab: Vocabulary) -> list[int]:
    """The boundaries of a spelled word's tokens."""
    bounds = vocab.symbol_bounds(word)
    if len(bounds) > LONG_WORD:
        return heap_bounds(word, vocab)
    rank = vocab.ranks.get
    # ranks[i] is that of the pair of parts that begin at bounds[i] and bounds[i + 1]
    ranks = [rank((word[a:b], word[b:c]), NEVER) for a, b, c in zip(bounds, bounds[1:], bounds[2:])]
    while ranks:
        least = min(ranks)
        if least == NEVER:
            break
        i = ranks.index(least)
        del bounds[i + 1], ranks[i]
        if i < len(ranks):
            ranks[i] = rank((word[bounds[i] : bounds[i + 1]], word[bounds[i + 1] : bounds[i + 2]]), NEVER)
        if i:
            ranks[i - 1] = rank((word[bounds[i - 1] : bounds[i]], word[bounds[i] : bounds[i + 1]]), NEVER)
    return bounds


class Encoder:
    """Packed token ids of texts, with the ids of recent words kept."""

    def __init__(self, vocab: Vocabulary):
        self._vocab = vocab
        self._words = ChunkCache(self._word)
        self._chunks = ChunkCache(self._chunk)

    def _word(self, word: str) -> bytes:
        if word in self._vocab.added:
            return pack([self._vocab.added[word]])
        bounds = merged_bounds(word, self._vocab)
        return pack([self._vocab.ids[word[a:b]] for a, b in zip(bounds, bounds[1:])])

    def _chunk(self, chunk: str) -> bytes:
        return b"".join([self._words[w] for w in self._vocab.spelled(chunk)])

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self._chunks.__getitem__, chunks(text))) if text else b""


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return b"".join([i.to_bytes(4, "little") for i in ids])


def unpack(packed: bytes) -> array:
    ids = array("I")
    ids.frombytes(packed)
    return ids


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(vocabulary(definition))


def encode(df: DataFrame, text: str = "text", ids: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, packed as little-endian unsigned
    32-bit integers, which is also how token files store them.

    A null or empty text has no ids. ``tokenizer`` is the tokenizer file's
    path; by default the word vocabulary in the folder TOKENIZER_DIR names.
    Repeated rows and other columns pass through as they are.
    """
    definition = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def start():
        encoder = _encoder(definition.value)
        return lambda texts: [[encoder.encode(t) for t in texts.to_pylist()]]

    return add_columns(df, text, [T.StructField(ids, T.BinaryType(), False)], start)


def decode(df: DataFrame, ids: str = "token_ids", text: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """Add the text that packed ids stand for: their tokens, joined by one
    space, as a tokenizer file without a decoder has it. Null ids give an
    empty text; an id outside the vocabulary is an error."""
    definition = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def start():
        by_id = {i: token for token, i in vocabulary(definition.value).ids.items()}
        token = by_id.__getitem__
        return lambda packed: [pa.array([" ".join(map(token, unpack(p or b""))) for p in packed.to_pylist()], pa.string())]

    return add_columns(df, ids, [T.StructField(text, T.StringType(), False)], start)
