"""The vocabulary of a word-level byte-pair tokenizer file.

The file (the JSON format of the tokenizers library) holds the merge rules,
the ids of the tokens and the added tokens that are recognised inside texts.
Text is composed (NFC), lower-cased, cut into words by the pattern in the
file and spelled as one printable character per UTF-8 byte, the last one
carrying the end-of-word suffix.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex

DEFAULT_FILE = "word_bpe_49k.json"

# Entries that each of a cache's two generations holds, and the characters of the
# longest key kept: with usual words a worker's caches take some 100 MB.
CACHE_ENTRIES = 120_000
LONGEST_KEY = 256


def default_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def read_definition(path: str | None = None) -> str:
    """The tokenizer file's text, read on the driver and sent to the tasks."""
    with open(path or default_path(), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Merge ranks, token ids and the rules that cut texts into words."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.suffix: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.ranks: dict[tuple[str, str], int] = {tuple(pair): r for r, pair in enumerate(model["merges"])}
        self.added: dict[str, int] = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.ids.update(self.added)
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(split["pattern"]["Regex"]).findall
        self._added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split if self.added else None
        self._bytes = byte_characters()

    def spelled(self, chunk: str) -> list[str]:
        """The words of a piece of text as strings of byte characters ending
        in the suffix; added tokens stand as they are."""
        if chunk.isascii() and chunk.isprintable() and not any([a in chunk for a in self.added]):
            return [word + self.suffix for word in self._words(chunk.lower())]  # these bytes stand for themselves
        parts = self._added(chunk) if self._added else [chunk]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(part)
                continue
            # one character at a time, so a final sigma gets no special form
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self._words(plain):
                out.append("".join([self._bytes[b] for b in word.encode()]) + self.suffix)
        return out

    def symbol_bounds(self, word: str) -> list[int]:
        """Where the symbols of a spelled word begin, and its end."""
        return [*range(len(word) - len(self.suffix)), len(word)]


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The parsed vocabulary, kept by each Python worker."""
    return Vocabulary(definition)


class ChunkCache(dict):
    """Results by key, in two generations: when the newer one is full it
    replaces the older, so keys in use stay and memory is bounded. Results of
    long keys, which seldom come again, are made anew each time."""

    def __init__(self, make: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self._make, self._entries, self._older = make, entries, {}

    def __missing__(self, key):
        if len(key) > LONGEST_KEY:
            return self._make(key)
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= self._entries:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


def chunks(text: str) -> list[str]:
    """A text cut at spaces and line ends, which no word crosses."""
    return text.replace("\n", " ").split(" ")
