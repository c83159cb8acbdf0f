"""Listing pages: flattening, quarantine and field drift against a plain
Python reading of the same pages."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest

from feedhouse import jobs
from feedhouse.sources import listings
from tests.conftest import data_dir

FIELDS = {e: f for e, (f, _) in listings.ENTITIES.items()}


def python_reason(status, body):
    if status != 200:
        return "status"
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json"
    data = doc.get("data") if isinstance(doc, dict) else None
    if not isinstance(data, dict) or not isinstance(data.get("children"), list):
        return "no_children"
    return None


def text(field, value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "True" if value else "False"
    if field == "created_utc":
        return f"{int(value)}.0" if float(value).is_integer() else repr(float(value))
    if isinstance(value, str):
        return value
    return str(value)


def stamp(ts: pd.Timestamp) -> str:
    t = ts.to_pydatetime().astimezone(dt.timezone.utc)
    return t.strftime("%Y_%m_%d-%I_%M_%S_%p")


def python_rows(pages: pd.DataFrame, entity: str) -> list[tuple]:
    infix = listings.ENTITIES[entity][1]
    out = []
    for p in pages.itertuples():
        if p.entity != entity or python_reason(p.status, p.body):
            continue
        name = f"comments_{stamp(p.fetched_at)}.csv" if infix is None else f"{p.feed}_{infix}_{stamp(p.fetched_at)}.csv"
        for i, child in enumerate(json.loads(p.body)["data"]["children"]):
            rec = child.get("data") or {}
            vals = []
            for col, src in FIELDS[entity]:
                if src is None:
                    vals.append("n/a_submissions" if col == "parent_id" else "null")
                else:
                    vals.append(text(src, rec.get(src)))
            out.append((name, i, *vals))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("entity", ["user", "community", "submission", "comment"])
def test_landing_matches_python_reading(spark, folder, entity):
    root = os.path.join(data_dir(), folder)
    pages = pd.read_parquet(f"{root}/listing_pages.parquet")
    got = getattr(jobs, f"land_{'user' if entity == 'user' else entity}_listings")(spark, root)
    cols = ["file_name", "row_index"] + [c for c, _ in FIELDS[entity]]
    spark_rows = sorted((tuple(r[c] for c in cols) for r in got.collect()), key=str)
    assert spark_rows == python_rows(pages, entity)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_matches_python_reading(spark, folder):
    root = os.path.join(data_dir(), folder)
    pages = pd.read_parquet(f"{root}/listing_pages.parquet")
    want = sorted((p.page_id, r) for p in pages.itertuples() if (r := python_reason(p.status, p.body)))
    got = sorted((r.page_id, r.reason) for r in jobs.quarantine_listing_pages(spark, root).collect())
    assert got == want


def test_quarantine_reasons_in_order(spark):
    # Made-up pages covering each rejection reason.
    pages = spark.createDataFrame(
        [
            (1, "user", "new", dt.datetime(2021, 10, 1), 503, "<html>busy</html>"),
            (2, "user", "new", dt.datetime(2021, 10, 1), 200, "<html>"),
            (3, "user", "new", dt.datetime(2021, 10, 1), 200, '{"message": "Unauthorized", "error": 401}'),
            (4, "user", "new", dt.datetime(2021, 10, 1), 200, '{"kind": "Listing", "data": {"children": []}}'),
            (5, "user", "new", dt.datetime(2021, 10, 1), 401, '{"error": 401}'),
        ],
        "page_id bigint, entity string, feed string, fetched_at timestamp, status int, body string",
    )
    got = {r.page_id: r.reason for r in listings.quarantine_pages(pages).collect()}
    assert got == {1: "status", 2: "not_json", 3: "no_children", 5: "status"}
    assert listings.flatten(pages, "user").count() == 0


def test_field_drift_matches_python_reading(spark, odd):
    pages = pd.read_parquet(f"{odd}/listing_pages.parquet")
    records, present, nulls = {}, {}, {}
    for p in pages.itertuples():
        if python_reason(p.status, p.body):
            continue
        for child in json.loads(p.body)["data"]["children"]:
            records[p.entity] = records.get(p.entity, 0) + 1
            for k, v in (child.get("data") or {}).items():
                present[(p.entity, k)] = present.get((p.entity, k), 0) + 1
                nulls[(p.entity, k)] = nulls.get((p.entity, k), 0) + (v is None)
    want = sorted((e, f, records[e], n, nulls[(e, f)]) for (e, f), n in present.items())
    got = sorted(tuple(r) for r in jobs.listing_field_drift(spark, odd).collect())
    assert got == want


def test_malformed_pages_and_children(spark):
    # Deliberately corrupted pages, made up for this test.
    import datetime as dt

    from feedhouse.sources.listings import quarantine_pages, records

    good = '{"kind":"t5","data":{"id":"a"}}'
    bodies = {
        1: '{"data":{"children":[%s]}} stray' % good,
        2: '{"data":{"children":"[1]"}}',
        3: '{"data":{"children":[%s, 7, null, "x", %s]}}' % (good, good),
        4: '{"data":{"children":[]}}',
        5: '{"data":{"children":[]}}, {}',
        6: "",
        7: '{"data":{"children":[]}}] x',
    }
    pages = spark.createDataFrame(
        [(i, "community", "new", dt.datetime(2021, 10, 1), 200, b) for i, b in bodies.items()],
        "page_id long, entity string, feed string, fetched_at timestamp, status int, body string",
    )
    reasons = {r.page_id: r.reason for r in quarantine_pages(pages).collect()}
    assert reasons == {1: "not_json", 2: "no_children", 5: "not_json", 6: "not_json", 7: "not_json"}
    assert sorted((r.page_id, r.row_index) for r in records(pages).collect()) == [(3, 0), (3, 4)]


def test_repeated_keys_and_children_without_data(spark):
    """Made-up pages that are valid JSON, if odd, and some that aren't."""
    bodies = [
        '{"data":{"children":[{"data":{"id":"a","id":"b","url":null}},{"kind":"t3"},{"data":null},null,"text",{"data":[1]}]},"z":1,"z":2}',
        '{"data":{"children":[]}}', "[1]", "null", "1],[2", '1},{"page":2', "{'data':{'children':[]}}", '{"a":1} {"b":2}', "", None,
    ]
    pages = spark.createDataFrame(
        [(i, "user", "new", dt.datetime(2021, 10, 1), 200, b) for i, b in enumerate(bodies)],
        "page_id long, entity string, feed string, fetched_at timestamp, status int, body string",
    )
    rows = listings.flatten(pages, "user").orderBy("row_index").collect()
    assert [(r.row_index, r.id, r.url) for r in rows] == [(0, "b", None), *((i, None, None) for i in (1, 2, 5))]
    reasons = {r.page_id: r.reason for r in listings.quarantine_pages(pages).collect()}
    assert reasons == {2: "no_children", 3: "no_children", **dict.fromkeys(range(4, 10), "not_json")}
    drift = {r.field: (r.records, r.present, r.null_values) for r in listings.field_drift(pages).collect()}
    assert drift == {"id": (4, 1, 0), "url": (4, 1, 1)}
