"""Token counts of whole texts without producing identifiers.

The symbols of a word form a linked list and its adjacent pairs a heap by
merge rank. The lowest pair is popped and merged until none is left; the
count is the number of symbols at first less the number of merges.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedhouse.llm.batches import add_columns
from feedhouse.llm.word_bpe import ChunkCache, Vocabulary, chunks, read_definition, vocabulary

# Counts take little room beside their keys, so more are kept than of token ids.
CACHE_ENTRIES = 400_000


def _merge(word: str, vocab: Vocabulary) -> tuple[int, list[int]]:
    """The number of merges in a spelled word, and for each symbol the index
    of the next one left, or 0 for a symbol that was merged into another."""
    bounds = vocab.symbol_bounds(word)
    n = len(bounds) - 1
    after, before = [*range(1, n + 1)], [*range(-1, n)]
    rank = vocab.ranks.get

    def pair(i: int) -> int | None:
        j = after[i]
        return rank((word[bounds[i] : bounds[j]], word[bounds[j] : bounds[after[j]]])) if j < n else None

    # the right end of a pair tells a stale entry, whose symbols have grown, from a current one
    heap = [(r, i, after[after[i]]) for i in range(n) if (r := pair(i)) is not None]
    heapify(heap)
    merges = 0
    while heap:
        r, i, end = heappop(heap)
        j = after[i]
        if not j or j >= n or after[j] != end or pair(i) != r:
            continue
        after[i], before[end], after[j] = end, i, 0
        merges += 1
        for k in (before[i], i):
            if k >= 0 and (r := pair(k)) is not None:
                heappush(heap, (r, k, after[after[k]]))
    return merges, after


def heap_bounds(word: str, vocab: Vocabulary) -> list[int]:
    """The boundaries of a spelled word's tokens."""
    bounds, (_, after) = vocab.symbol_bounds(word), _merge(word, vocab)
    out, i = [0], 0
    while i < len(after):
        i = after[i]
        out.append(bounds[i])
    return out


class Counter:
    """Token counts of texts, with the counts of recent words kept."""

    def __init__(self, vocab: Vocabulary):
        self._vocab = vocab
        self._words = ChunkCache(self._word, CACHE_ENTRIES)
        self._chunks = ChunkCache(lambda chunk: sum([self._words[w] for w in vocab.spelled(chunk)]), CACHE_ENTRIES)

    def _word(self, word: str) -> int:
        if word in self._vocab.added:
            return 1
        return len(word) - len(self._vocab.suffix) - _merge(word, self._vocab)[0]

    def count(self, text: str | None) -> int:
        return sum(map(self._chunks.__getitem__, chunks(text))) if text else 0


@lru_cache(maxsize=2)
def _counter(definition: str) -> Counter:
    return Counter(vocabulary(definition))


def count_tokens(df: DataFrame, text: str = "text", count: str = "n_tokens", tokenizer: str | None = None) -> DataFrame:
    """Add the number of tokens of each whole text; a null or empty text has
    none. ``tokenizer`` is the tokenizer file's path; by default the word
    vocabulary in the folder TOKENIZER_DIR names. Repeated rows and other
    columns pass through as they are."""
    definition = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def start():
        counter = _counter(definition.value)
        return lambda texts: [[counter.count(t) for t in texts.to_pylist()]]

    return add_columns(df, text, [T.StructField(count, T.LongType(), False)], start)
