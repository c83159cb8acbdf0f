"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from feedhouse.llm import lexical_search
from feedhouse.llm.jobs import search_documents


def plain_scores(documents, items, k):
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counted = [(i, Counter(terms(t))) for i, t in documents]
    held = Counter(t for _, c in counted for t in c)
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 100 - 90 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)]
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()), key=str)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with common and rare words, copies, and odd rows."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["Été", "漢字", "ÇA"]
    often = [1 / (i + 1) for i in range(len(words))]
    documents = [(i, " ".join(draw.choices(words, often, k=draw.choice([1, 5, 40, 200])))) for i in range(600)]
    documents += [(1000 + i, documents[i][1]) for i in range(40)] + [documents[3], (None, "w250 w251"), (2000, None), (2001, ""), (2002, " ,.! "), (2003, "W1-w2_w3" * 3000)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 8, 30])))) for i in range(30)]
    return documents, [*items, (50, None), (51, "?"), (52, "nowhere"), (None, "w250 w9"), (53, documents[8][1])]


@pytest.mark.parametrize("block_words", [1 << 20, 100])
def test_equals_plain_scoring(spark, texts, monkeypatch, block_words):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block_words)
    documents, items = texts
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, score int, rank string")
    asked = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, doc_id int")
    assert found(lexical_search.best_documents(docs, asked, k=7)) == plain_scores(documents, items, 7)


def test_empty_tables_give_no_rows(spark, texts):
    docs, asked = spark.createDataFrame(texts[0], "doc_id long, text string"), spark.createDataFrame(texts[1], "item_id long, text string")
    for d, q in ((docs.where("false"), asked), (docs, asked.where("false"))):
        assert lexical_search.best_documents(d, q).count() == 0


def test_job_ranks_all_documents(spark, tiny):
    docs, items = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_scores([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 10)
    assert found(search_documents(spark, tiny)) == want
