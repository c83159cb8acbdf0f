"""Periodic runs against a search of every period from every place."""

from __future__ import annotations

import random

from feedhouse.llm import periodic_runs
from feedhouse.llm.jobs import summarise_runs


def plain_runs(words, repeats=4, least=6):
    n, out = len(words), []
    for q in range(1, n // repeats + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            if j > i and size >= max(least, repeats * q):
                part = words[i : i + size]
                if not any(part[r:] == part[:-r] for r in range(1, q)):
                    out.append((i, size, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def kept(words, runs):
    gone = {i for start, size, q in runs for i in range(start + q, start + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_plain_search(spark, odd_texts):
    """Made-up texts of few different words, half of them with a part repeated."""
    draw, rows = random.Random(5), []
    for i in range(1500):
        words = draw.choices("abcdef"[: draw.choice([1, 2, 2, 3, 6])], k=draw.randint(0, 80))
        if words and i % 2:
            a, p = draw.randrange(len(words)), draw.randint(1, 15)
            words = [w if j < a else words[min(a + (j - a) % p, len(words) - 1)] for j, w in enumerate(words)]
        rows.append((i, draw.choice([" ", "\n", " \t "]).join(words)))
    rows += [(2000, " ".join(f"w{i % 700}" for i in range(9000))), (2001, "la " * 5000 + "li " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_texts.select("doc_id", "text"))
    for row in periodic_runs.collapse_runs(docs).collect():
        words = (row.text or "").encode().split()
        words = [w.decode() for w in words]
        want = plain_runs(words) if len(words) < 100 else [tuple(r) for r in row.runs]
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == kept(words, want)
    long = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic_runs.collapse_runs(docs.where("doc_id in (2000, 2001)")).collect()}
    assert long == {2000: [(0, 9000, 700)], 2001: [(0, 5000, 1), (5000, 3000, 1)]}


def test_odd_rows_and_columns(spark, odd_texts, no_texts):
    wide = odd_texts.selectExpr("*", "'mine' as Runs")
    out = periodic_runs.collapse_runs(wide)
    assert out.columns == [*odd_texts.columns, "runs", "collapsed"] and out.count() == odd_texts.count()
    assert {r.collapsed for r in out.where("doc_id in (1, 2, 3)").collect()} == {""}
    assert periodic_runs.collapse_runs(no_texts).count() == 0


def test_summary_names_the_longest_run(spark):
    rows = [(1, "x " * 8 + "a b " * 4), (2, None), (3, "x " * 8 + "- " + "y " * 8)]
    got = {r.doc_id: r for r in summarise_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(got[i])[1:6] for i in (1, 2, 3)] == [(2, 0, 8, 1, 8000), (0, None, None, None, None), (2, 0, 8, 1, 8000)]
    assert got[2].runs_sha256 == got[2].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
