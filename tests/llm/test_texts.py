"""Text operators against brute-force versions on built rows and small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from feedhouse.llm import bpe_codec, byte_model, decontaminate, jobs, license_scan, repeats, simhash, token_counts
from feedhouse.llm.word_bpe import Vocabulary, default_path, read_definition
from feedhouse.sources.tables import read_table
from pyspark.sql import functions as F
from tokenizers import Tokenizer


def pairs(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def same(rows, want):
    assert Counter(map(tuple, rows)) == Counter(want)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_path())


def test_tokens_equal_the_tokenizers_library_on_random_text(library):
    vocab = Vocabulary(read_definition())
    encoder, counter = bpe_codec.Encoder(vocab), token_counts.Counter(vocab)
    letters, rng = "aàÀÉb'sS tT\n<|endoftext|>Σς12³½漢ſK İ.,!%\x1c\x85\xa0́\u200b😀e", random.Random(5)
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    texts += [t + "<|endoftext|>" + t for t in texts[:200]] + ["".join(rng.choices("abcdefgh", k=2000))]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert list(bpe_codec.unpack(encoder.encode(text))) == found.ids
        assert counter.count(text) == len(found.ids)


def test_encode_decode_and_count_odd_rows(odd_texts, no_texts, library):
    coded = bpe_codec.decode(bpe_codec.encode(odd_texts)).collect()
    want = {t: library.encode(t or "", add_special_tokens=False).ids for _, t in pairs(odd_texts)}
    assert len(coded) == odd_texts.count()
    for r in coded:
        assert r.token_ids == struct.pack(f"<{len(want[r.text])}I", *want[r.text])
        assert r.decoded == library.decode(want[r.text], skip_special_tokens=False)
        assert r.fingerprint == 7
    counted = token_counts.count_tokens(odd_texts)
    assert counted.columns == ["doc_id", "text", "score", "fingerprint", "n_tokens"]
    same(counted.select("doc_id", "n_tokens").collect(), [(i, len(want[t])) for i, t in pairs(odd_texts)])
    assert token_counts.count_tokens(bpe_codec.encode(no_texts)).count() == 0


def test_license_scan(spark, odd_texts, no_texts):
    docs = odd_texts.select("doc_id", "text").unionByName(spark.createDataFrame([
        (20, "Cc BY cc-by; General Public License, ALL rights reserved"),
        (21, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"),
        (22, "all rights are reserved"),
    ], "doc_id long, text string"))
    found = {}
    for r in license_scan.scan_licenses(docs).collect():
        found.setdefault(r.doc_id, []).append((r.n_words, [(s.label, s.start, s.end) for s in r.spans]))
    assert found[20] == [(10, [("cc-by", 0, 2), ("cc-by", 2, 4), ("gpl", 4, 7), ("reserved", 7, 10)])]
    assert [s[0] for s in found[21][0][1]] == ["mit"] and found[22] == [(4, [])]
    assert found[1] == found[2] == found[3] == [(0, [])] and found[4] == [(1, [])] * 2 and found[5] == [(60_000, [])]
    assert sum(map(len, found.values())) == docs.count()
    assert license_scan.scan_licenses(no_texts).count() == 0


def test_contained_benchmark_items(spark, odd_texts, no_texts):
    item = [f"q{i}" for i in range(30)]
    noise = " ".join(f"n{i}" for i in range(4000))
    docs = odd_texts.select("doc_id", "text").unionByName(spark.createDataFrame([
        (30, f"{noise} {' '.join(item).upper()}! {noise}"),
        (31, " ".join([*item[:15], "changed", *item[16:]])),  # 21 of 26 shingles
        (32, " ".join([*item[:10], "a", *item[11:20], "b", *item[21:]])),  # 16 of 26
        (33, "and only three"),
    ], "doc_id long, text string"))
    items = spark.createDataFrame([(1, ", ".join(item)), (1, ", ".join(item)), (2, "Only three"), (3, None), (4, "!?")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.shared for r in decontaminate.contained_items(docs, items).collect()}
    assert got == {(30, 1): 26, (31, 1): 21, (33, 2): 1}
    assert decontaminate.contained_items(no_texts, items).count() == 0
    assert decontaminate.contained_items(docs, items.where("false")).count() == 0


def test_gray_index_finds_all_near_codes():
    rng = np.random.default_rng(3)
    for n in (1, 9, 70, 1500):
        codes = rng.integers(0, 1 << 63, n // 6 + 1, dtype=np.uint64)[rng.integers(0, n // 6 + 1, n)]
        for _ in range(3):
            codes ^= np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)
        index = simhash.GrayIndex(np.unique(codes))
        i, j = np.nonzero(np.triu(np.bitwise_count(index.codes[:, None] ^ index.codes) <= 2, 1))
        assert set(zip(*map(np.ndarray.tolist, index.links(2)))) == set(zip(i.tolist(), j.tolist()))


def test_near_duplicates(spark, odd_texts, no_texts):
    chain = odd_texts.select("doc_id", "text")
    found = simhash.near_duplicates(chain).collect()
    prints = {}
    for doc, text in pairs(chain):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        bits = [sum(xxhash.xxh64_intdigest(s, 42) >> b & 1 for s in shingles) for b in range(64)]
        prints.setdefault(doc, []).append(sum(1 << b for b in range(64) if 2 * bits[b] > len(shingles)))
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in found) == Counter((d, f) for d, fs in prints.items() for f in fs)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == 4 and groups[None] is None
    assert simhash.near_duplicates(no_texts).count() == 0


def test_remove_repeats(odd_texts, no_texts):
    out = repeats.remove_repeats(odd_texts)
    assert out.columns == [*odd_texts.columns, "n_words", "removed", "kept"]
    kept = {r.doc_id: r for r in out.collect()}
    assert out.count() == odd_texts.count()
    assert kept[6].kept == "before it after it" and [tuple(s) for s in kept[6].removed] == [(2, 62)]
    assert kept[7].kept == "Elsewhere" and kept[4].kept == "One" and kept[1].kept == kept[3].kept == ""
    assert kept[5].n_words == 60_000 and kept[5].kept == ""  # its words recur every 5003
    assert repeats.remove_repeats(no_texts).count() == 0


def test_repeats_equal_a_count_of_all_windows(spark, odd):
    docs = {r.doc_id: (r.text or "").encode().split() for r in read_table(spark, odd, "documents").collect()}
    seen = Counter(tuple(w[i : i + 35]) for w in docs.values() for i in range(len(w) - 34))
    want = []
    for doc, words in docs.items():
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        want.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    same(jobs.remove_repeated_passages(spark, odd).collect(), want)


def test_byte_model(spark, odd_texts, no_texts):
    training = odd_texts.where("doc_id != 5")
    found = byte_model.score_texts(odd_texts, training).collect()
    tokens = {t: [*(t or "").encode().lower().split(), None] for _, t in pairs(odd_texts)}
    counts = Counter(w for _, t in pairs(training) for w in tokens[t])
    n, v = sum(counts.values()), len(counts)
    want = Counter((i, len(tokens[t]), sum(counts[w] > 0 for w in tokens[t])) for i, t in pairs(odd_texts))
    assert Counter((r.doc_id, r.n_tokens, r.n_known) for r in found) == want
    base = {i: sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens[t]) for i, t in pairs(odd_texts) if i != 8}
    assert all(r.train_tokens == n and math.isclose(r.base_score, base[r.doc_id], rel_tol=1e-9) for r in found if r.doc_id != 8)
    assert all(r.score < 0 for r in found)
    assert byte_model.score_texts(no_texts, training).count() == 0
    untrained = byte_model.score_texts(odd_texts, no_texts).where("doc_id = 4").first()
    assert untrained.n_known == 0 and math.isclose(untrained.score, -4 * 8 * math.log10(2))


def test_byte_model_probabilities_add_up(spark):
    docs = spark.createDataFrame([(i, "the cat and the dog " * 5) for i in range(20)], "doc_id long, text string")
    starts = [int.from_bytes(context, "big") << 8 for context in (b"\0\0\0\0\0", b" eht ", b"zzzzz")]
    asked = spark.createDataFrame([(start + byte, 0, 1) for start in starts for byte in range(256)], "code long, n long, times long")
    trained = byte_model._count_codes(docs).withColumn("times", F.lit(0).cast("long"))
    values = {r.code: r.value for r in byte_model.code_values(trained.unionByName(asked)).collect()}
    for start in starts:
        assert math.isclose(sum(10 ** values[start + byte] for byte in range(256)), 1)
    texts = spark.createDataFrame([(1, "the dog and the cat"), (2, "tac eht dna god eht")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in byte_model.score_texts(texts, docs).collect()}
    assert score[1] > score[2]


def test_byte_model_keeps_rare_contexts(spark, monkeypatch):
    """Which codes are broadcast makes no difference to the scores."""
    texts = [(i, f"{w} follows {w} in text {i}") for i, w in enumerate(["one", "three", "Ünï", "seven", "eleven"] * 8)]
    docs = spark.createDataFrame([*texts, (99, None), (99, None)], "doc_id long, text string")
    training = docs.where("doc_id % 5 < 4")
    want = sorted((r.doc_id, r.score) for r in byte_model.score_texts(docs, training).collect())
    for share in (1, 50):
        monkeypatch.setattr(byte_model, "SHARE", share)
        got = sorted((r.doc_id, r.score) for r in byte_model.score_texts(docs, training).collect())
        assert [i for i, _ in got] == [i for i, _ in want]
        assert all(math.isclose(a, b, rel_tol=1e-9) for (_, a), (_, b) in zip(got, want))


def test_license_words_follow_the_pattern(spark, odd):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {r.doc_id: len(word.findall((r.text or "").encode().lower().decode())) for r in read_table(spark, odd, "documents").collect()}
    assert {r.doc_id: r.n_words for r in jobs.scan_document_licenses(spark, odd).collect()} == want


def test_fingerprint_links_equal_all_pairs(spark, monkeypatch):
    """Made-up fingerprints: at random, in chains, and many that share most bits."""
    monkeypatch.setattr(simhash, "BUCKET", 64)
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", 200)
    draw = np.random.default_rng(5)
    codes = draw.integers(0, 1 << 63, 1500, np.int64)
    near = codes[:500] ^ (1 << draw.integers(0, 62, 500)) ^ (1 << draw.integers(0, 62, 500))
    alike = codes[0] ^ draw.integers(0, 1 << 12, 600)
    codes = np.unique(np.concatenate([codes, near, alike]))
    frame = spark.createDataFrame([(int(c),) for c in codes], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.fingerprint_links(frame, 2).collect()}

    def groups(pairs):
        root = {int(c): int(c) for c in codes}

        def find(c):
            while root[c] != c:
                c = root[c]
            return c

        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {c: find(c) for c in root}

    pairs = [(int(a), int(b)) for i, a in enumerate(codes) for b in codes[i + 1 :][np.bitwise_count(codes[i + 1 :] ^ a) <= 2]]
    assert links and all((a ^ b).bit_count() <= 2 for a, b in links)
    assert groups(links) == groups(pairs)


def test_texts_without_an_id_are_told_apart(spark):
    """Two made-up texts whose 32-bit hashes are equal."""
    docs = spark.createDataFrame([(None, "plain words 74734"), (None, "cc by 10592")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in license_scan.scan_licenses(docs).collect()) == [0, 1]
