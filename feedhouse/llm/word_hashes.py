"""Hashes of the words of a text and of runs of words, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE, RUN_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
POWERS = 1 << 16
GROUP_BYTES = 1 << 20


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_POWERS = np.cumprod(np.full(POWERS, BASE, np.uint64))

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _word_bytes(text: bytes, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start and end of each word, and each byte's share in its word's hash."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~breaks[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    reach = np.diff(np.append(starts, len(data)))  # of each word and the breaks after it
    place = np.arange(len(data))
    place[starts[0] :] -= np.repeat(starts, reach)
    weight = _POWERS[place & (POWERS - 1)] + (place >> 16).astype(np.uint64)
    return starts, ends, np.where(inside[1:-1], _BYTES[data] * weight, np.uint64(0))


def words(text: bytes, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, end and 64-bit hash of each word of a text; ``breaks`` tells
    for each byte value whether it separates words."""
    starts, ends, values = _word_bytes(text, breaks)
    if not len(starts):
        return starts, ends, values
    return starts, ends, _mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def words_of_texts(texts: list[bytes], breaks: np.ndarray = SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of consecutive texts of ``GROUP_BYTES`` together, or one text
    that has more: how many texts they are, where each one's words begin and the
    last one's end, and the hashes of all words. Line feeds must be among
    ``breaks``."""
    first, size = 0, 0
    for i, text in enumerate([*texts, b""]):
        if i == len(texts) or size + len(text) > GROUP_BYTES:
            if i > first:
                group = texts[first:i]
                starts, _, hashes = words(b"\n".join(group), breaks)
                yield i - first, np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in group)])), hashes
            first, size = i, 0
        size += len(text)


def word_parts(text: bytes, lengths: tuple[int, ...], breaks: np.ndarray = SPACE) -> np.ndarray:
    """One row per word: its hash, then that of its first bytes for each of
    ``lengths``, or 0 where the word isn't longer."""
    starts, ends, values = _word_bytes(text, breaks)
    out = np.zeros((len(starts), 1 + len(lengths)), np.uint64)
    if len(starts):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        size = ends - starts
        out[:, 0] = _mixed(sums[ends] - sums[starts] + size.astype(np.uint64))
        for i, n in enumerate(lengths, 1):
            longer = size > n
            at = starts[longer]
            # an odd multiple apart from whole words, so that a stem isn't taken for the word spelled like it
            out[longer, i] = _mixed((sums[at + n] - sums[at] + np.uint64(n)) * np.uint64(RUN_BASE))
    return out


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    out, covered, block, width = None, 0, hashes, 1
    while True:
        if length & width:
            if out is None:
                out = block
            else:
                n = len(hashes) - covered - width + 1
                out = out[:n] * np.uint64(pow(RUN_BASE, width, 1 << 64)) + block[covered : covered + n]
            covered += width
        if covered == length:
            return _mixed(out[: len(hashes) - length + 1])
        n = len(hashes) - 2 * width + 1
        block = block[:n] * np.uint64(pow(RUN_BASE, width, 1 << 64)) + block[width : width + n]
        width *= 2
