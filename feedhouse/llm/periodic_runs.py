"""Find stretches of a text in which the same words repeat over and over.

A run is a stretch of words with smallest period ``q`` that covers its period
several times and can't be made longer on either side. Runs are found with a
dictionary of basic factors: all stretches of 1, 2, 4, ... words get names, equal
for equal stretches, each length's made from pairs of names of the length before.
Where a stretch occurs again within twice its length, the distance to its
successor is a possible period, and successors at one distance from place to
place form the arithmetic progressions that a run consists of.

Texts are worked on in groups of about a megabyte, so that the work is done on
whole arrays however short they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedhouse.llm.batches import add_columns
from feedhouse.llm.word_hashes import words_of_texts


def find_runs(word: np.ndarray, document: np.ndarray, repeats: int = 4, least: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, length and smallest period of each run of at least ``least``
    words and ``repeats`` periods, sorted by start, then period.

    ``word`` holds a hash for each word of one or more documents in a row, and
    ``document`` the number of its document. ``repeats`` must be 3 or more: then
    a run's period ``q`` is the distance of successors for the stretches of ``q``
    to ``2q - 1`` words, of which one has a power of two as length.
    """
    n = len(word)
    first = np.concatenate([np.flatnonzero(np.diff(document, prepend=-1)), [n]])
    ends = np.repeat(first[1:], np.diff(first))  # where each place's document ends
    sizes = np.repeat(np.diff(first), np.diff(first))
    # No stretch is equal to one of another document, as the number is part of each name.
    place, name, length = np.arange(n), word + document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    found = [(np.empty(0, np.int64),) * 3]
    names = np.zeros(n, np.int64)
    while len(place):
        order = np.argsort(name, kind="stable")
        at, name = place[order], name[order]
        same = name[1:] == name[:-1]
        gap = np.diff(at)
        # Smaller distances have come up with shorter stretches.
        near = same & (gap <= length) & (2 * gap > length)
        start, period = at[:-1][near], gap[near]
        by_place = np.argsort(start)
        start, period = start[by_place], period[by_place]
        begins = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(begins[1:], len(start))[: len(begins)] - 1
        # Equal words ``period`` apart stand at all these places and to the end of the last stretch.
        extent = start[last] - start[begins] + length + period[last]
        long = extent >= np.maximum(least, repeats * period[begins])
        found.append((start[begins][long], extent[long], period[begins][long]))

        # Only stretches that occur again can be part of a longer one that does.
        again = np.append(same, False) | np.concatenate([[False], same])
        names[:] = 0
        names[at[again]] = np.cumsum(np.concatenate([[True], ~same]))[again]
        place = np.sort(at[again])
        fits = (place + 2 * length <= ends[place]) & (repeats * (length + 1) <= sizes[place])
        place = place[fits]
        left, right = names[place], names[place + length]
        place, name = place[right > 0], (left * (n + 1) + right)[right > 0]
        length *= 2
    start, extent, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, start))
    return start[order], extent[order], period[order]


def _runs_of_texts(texts: list[bytes], repeats: int, least: int) -> Iterator[list[tuple[int, int, int]]]:
    """For each text its runs, with starts counted from its own first word."""
    for count, first, hashes in words_of_texts(texts):
        document = np.repeat(np.arange(count), np.diff(first))
        start, length, period = find_runs(hashes, document, repeats, least)
        owner = document[start]
        runs = np.stack([start - first[owner], length, period], axis=1).tolist()
        edges = np.searchsorted(owner, np.arange(count + 1)).tolist()
        for i in range(count):
            yield runs[edges[i] : edges[i + 1]]


def collapse(split: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return split
    marks = np.zeros(len(split) + 1, np.int64)
    for start, length, period in runs:
        marks[start + period] += 1
        marks[start + length] -= 1
    return [split[i] for i in np.flatnonzero(np.cumsum(marks)[:-1] == 0).tolist()]


def collapse_runs(docs: DataFrame, text: str = "text", repeats: int = 4, least: int = 6) -> DataFrame:
    """``docs`` with ``runs``, an array of start, length and period in words,
    sorted by start, then period, and ``collapsed``, the text with one period of
    each run, its words joined by one space.

    Words are runs of anything but ASCII white space. Null, empty and blank texts
    have no words, no runs and an empty ``collapsed``. Texts are taken whole. Other
    columns pass through; those named like a new one are replaced. An empty table
    gives an empty one. A task's memory grows with its longest text only.
    """
    run = T.StructType([T.StructField(c, T.LongType(), False) for c in ("start", "length", "period")])
    fields = [T.StructField("runs", T.ArrayType(run, False), False), T.StructField("collapsed", T.StringType(), False)]

    def start():
        def work(column: pa.Array):
            texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
            found, kept = [], []
            for text, runs in zip(texts, _runs_of_texts(texts, repeats, least)):
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                kept.append(b" ".join(collapse(text.split(), runs)))
            return [found, pa.array(kept, pa.binary()).cast(pa.string())]

        return work

    return add_columns(docs, text, fields, start)
