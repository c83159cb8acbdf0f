"""URL filter, vector search and the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
from feedhouse.llm import top_k, url_filter
from feedhouse.sources.tables import read_table


def test_judge_pages(spark):
    def link(*to):
        return "".join(f'<a class="x" href="{t}">t</a>' for t in to)

    rows = [
        (1, "http://Bad.NET/x?q", link("http://worse.org/a")), (2, "https://a.example.net/en/1#f", link("//good.org/", "/own")),
        (3, "http://friend.org/", link("http://bad.net/")), (4, "http://good.org/p", None), (5, "http://fr.good.org/fr/", ""),
        (6, None, None), (7, "no address", "<a href>"), (8, "http://net", ""), (8, "http://net", ""), (9, "http://x.example.com/de/", ""),
        (10, "a://b.org/://c", ""),
    ]
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages).collect()}
    assert got == {
        1: ("bad.net", "/x", "net/", "block"), 2: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("friend.org", "/", None, "block"), 4: ("good.org", "/p", None, "allow"), 5: ("fr.good.org", "/fr/", "org/fr/", "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("net", "", None, "allow"),
        9: ("x.example.com", "/de/", "example.com/de/", "block"), 10: ("b.org", "/://c", None, "allow"),
    }
    assert url_filter.judge_pages(pages.where("false")).count() == 0


def test_verdicts_reach_far_and_equal_a_dense_solution(spark):
    """A made-up chain of 16 hosts to a blocked one, beside hosts that link at random."""
    draw, n = np.random.default_rng(3), 40
    names = [f"h{i}.com" for i in range(n)]
    links = {i: [i + 1] for i in range(15)} | {15: [], 16: [], 17: []} | {i: draw.integers(16, n, 3).tolist() for i in range(18, n)}
    rules = [url_filter.Rule("block", names[i]) for i in (15, 16)] + [url_filter.Rule("allow", names[i]) for i in (17, 18)]
    rows = [(i, f"http://{names[i]}/", "".join(f'<a href="http://{names[j]}/">x</a>' for j in to)) for i, to in links.items()]
    got = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules=rules).collect()}

    def spread(seeds, edges):
        step = np.zeros((n, n))
        for a, b in edges:
            step[b, a] += 1
        step += np.diag(step.sum(0) == 0)
        return np.linalg.solve(np.eye(n) - 0.5 * step / step.sum(0), 0.5 * np.isin(np.arange(n), seeds))

    forward = [(a, b) for a, to in links.items() for b in to]
    trust, distrust = spread([17, 18], forward), spread([15, 16], [(b, a) for a, b in forward])
    assert got[0].verdict == "block" and got[0].distrust > 0
    for i in set(range(n)) - {15, 16, 17, 18}:
        assert got[i].verdict == ("block" if distrust[i] > trust[i] else "allow")


def test_top_inner_products(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 100)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=8) * rng.choice([0.1, 1])).tolist()) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(50)]  # ties
    odd = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None, *[1.0] * 7]), (904, [float("inf")] * 8), (None, [9.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    want = set()
    for q in range(0, 450, 50):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(450), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in top_k.top_inner_products(df, df.where("vec_id % 50 = 0")).collect()} == want
    assert top_k.top_inner_products(df.where("false"), df.where("false")).count() == 0


def test_pipeline_stages(spark, odd):
    docs = read_table(spark, odd, "documents")
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == [*docs.columns, "token_ids", "n_tokens"]
    assert 0 < out.count() < docs.count() and out.select("doc_id").distinct().count() == out.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), odd).columns == docs.columns


def test_passage_stage_keeps_columns_and_null_texts(spark):
    """Made-up documents with columns named like the stage's own."""
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"a {passage}", 42, 5, "x", [1]), (2, f"{passage}  b", 40, 6, "y", []), (3, None, None, 7, "z", None), (4, " c  d ", 6, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_words int, kept string, removed array<int>")
    out = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert out.columns == docs.columns
    want = [(1, "a", 1, *rows[0][3:]), (2, "b", 1, *rows[1][3:]), rows[2], rows[3]]
    assert sorted(tuple(r) for r in out.collect()) == want


def test_pipeline_keeps_one_document_of_each_group(spark):
    """Made-up documents that share an id, or have none."""
    def text(word):
        return " ".join(f"{word}{i}" for i in range(300))

    rows = [(1, text("a")), (1, text("b")), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("c"))]
    rows += [(None, text("d")), (None, text("d").upper()), (None, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.lower()) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    want = [(1, text("a")), (1, text("b")), (3, text("c")), (None, text("d")), (None, text("e"))]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_pipeline_drops_only_contaminated_documents(spark, tmp_path):
    """Made-up documents that share an id, or have none."""
    item = " ".join(f"q{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(None, "clean"), (None, None), (1, "clean too"), (2, "clean")]
    docs = spark.createDataFrame([*clean, (None, f"with {item}"), (1, f"also {item}")], "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(clean, key=str)
