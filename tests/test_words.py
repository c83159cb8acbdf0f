"""Title word counts against a plain Python reading of the titles."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import regex

from feedhouse import jobs
from feedhouse.plans.reports import title_word_counts

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def python_counts(titles):
    occ, docs = Counter(), Counter()
    for t in titles:
        words = [w.lower() for w in WORD.findall(t)]
        occ.update(words)
        docs.update(set(words))
    return {w: (occ[w], docs[w]) for w in occ}


def test_matches_python_on_odd_rows(spark, odd):
    staged = pd.DataFrame([r.asDict() for r in jobs.stage_posts_job(spark, odd).collect()])
    titles = staged[(staged.kind == "submission") & staged.post_text.notna()].post_text
    got = {r.word: (r.occurrences, r.titles) for r in jobs.title_word_counts(spark, odd).collect()}
    assert got == python_counts(titles)


def test_unicode_rules(spark):
    # Made-up titles: accents composed and decomposed, superscripts, Greek
    # final sigma, underscores and the literal text null.
    titles = ["Café CAFÉ café", "x² ½ 42 _a_b", "ΟΔΟΣ οδος", "null", "Ⅳ IV"]
    df = spark.createDataFrame(
        [("f", i, "submission", t) for i, t in enumerate(titles)],
        "file_name string, row_index bigint, kind string, post_text string",
    )
    got = {r.word: (r.occurrences, r.titles) for r in title_word_counts(df).collect()}
    assert got == python_counts(titles)


def test_titles_without_readable_row_index_count_each(spark):
    rows = [("f", None, "submission", "Cats and cats"), ("f", None, "submission", "cats")]
    df = spark.createDataFrame(rows, "file_name string, row_index bigint, kind string, post_text string")
    got = {r.word: (r.occurrences, r.titles) for r in title_word_counts(df).collect()}
    assert got == {"cats": (3, 2), "and": (1, 1)}
