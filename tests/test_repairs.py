"""Repeated facts go, separate observations stay, and a stopped repair can be repeated."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedhouse.operators.ordered import running_total
from feedhouse.operators.staging import conform_posts, distinct_rows
from feedhouse.plans.loads import legacy_post_rows, load_post_fact_compat
from feedhouse.plans.repairs import REMOVED, drop_repeated_facts
from feedhouse.schemas import POST_FACT_COLUMNS, POST_FACT_SCHEMA
from feedhouse.sources.tables import read_table
from feedhouse.sources.warehouse import StoredWarehouse


def rows(df):
    return Counter(tuple(r) for r in df.select(*POST_FACT_COLUMNS).collect())


def repaired(facts, posts):
    """The facts that should stay, worked out group by group."""
    landed = Counter(tuple(str(v) for v in r) for r in posts.select(*POST_FACT_COLUMNS[:-1]).collect())
    alike = defaultdict(list)
    for fact in facts.elements():
        alike[fact[:-1]].append(fact)
    return Counter(f for v, found in alike.items() for f in sorted(found, key=lambda f: f[-1])[: landed[tuple(map(str, v))] or None])


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_repeats_of_reruns_go(spark, tables, request, scratch, monkeypatch):
    root = request.getfixturevalue(tables)
    assert POST_FACT_COLUMNS[-1] == "seq_id"
    wh, landed = StoredWarehouse(spark, scratch), read_table(spark, root, "post_rows")
    wh.replace("post_fact", read_table(spark, root, "post_fact"))
    for _ in range(2):
        load_post_fact_compat(wh, landed)
    posts = conform_posts(distinct_rows(legacy_post_rows(landed)), compat=True)
    before = rows(wh.table("post_fact"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(wh, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            drop_repeated_facts(wh, posts)
    assert rows(wh.table("post_fact")) == before

    after = rows(drop_repeated_facts(wh, posts))
    assert after == repaired(before, posts)
    assert before - after == rows(wh.table(REMOVED)) and before != after
    assert rows(drop_repeated_facts(wh, posts)) == after
    assert rows(wh.table(REMOVED)) == before - after


def test_facts_without_landed_posts_stay(spark, tiny, scratch):
    wh = StoredWarehouse(spark, scratch)
    facts = read_table(spark, tiny, "post_fact")
    wh.replace("post_fact", facts.unionByName(facts.withColumn("seq_id", F.col("seq_id") + 1_000_000)))
    assert drop_repeated_facts(wh, facts.where("false")).count() == 2 * facts.count()


def test_copies_under_one_key_and_what_is_shuffled(spark, scratch, capfd):
    # Made-up facts: five copies of one row under the same key, two of which have landed, and null apart from "".
    wh = StoredWarehouse(spark, scratch)
    blank = {c: F.lit(None).cast(f.dataType) for f in POST_FACT_SCHEMA for c in [f.name]}
    facts = spark.createDataFrame([("a", 1)] * 5 + [("", 2), (None, 3), (None, 4)], "author string, seq_id long")
    facts = facts.withColumns({c: v for c, v in blank.items() if c not in facts.columns}).select(*POST_FACT_COLUMNS)
    wh.replace("post_fact", facts)
    posts = facts.where("seq_id = 1").limit(2).unionByName(facts.where("seq_id = 3"))
    left = Counter((r["author"], r["seq_id"]) for r in drop_repeated_facts(wh, posts).collect())
    assert left == {("a", 1): 2, ("", 2): 1, (None, 3): 1}
    assert wh.table(REMOVED).count() == 4
    capfd.readouterr()
    keyed = spark.range(9).select(F.struct("id").alias("file"), "id", F.lit(1).alias("one"))
    with_join = keyed.hint("merge")
    running_total(with_join, [], ["id"], "file", "one", "place").explain()
    assert "coalesce(file" not in capfd.readouterr().out
