"""Keyed JSON export: last row per id wins, text kept, written and read back."""

from __future__ import annotations

import pandas as pd
import pytest

from feedhouse import jobs
from feedhouse.schemas import COMMUNITY_LANDING_COLUMNS, USER_LANDING_COLUMNS
from feedhouse.sources.keyed_json import last_row_per_id, read_keyed_json, write_keyed_json


def python_export(path, columns):
    df = pd.read_parquet(path)
    df = df[df["id"].notna()].copy()
    stamp = pd.to_datetime(
        df["file_name"].str.extract(r"(\d{4}_\d{2}_\d{2}-\d{2}_\d{2}_\d{2}_(?:AM|PM))")[0],
        format="%Y_%m_%d-%I_%M_%S_%p",
        errors="coerce",
    )
    df["_s"], df["_i"] = stamp, df["_c0"].astype("int64")
    df = df.sort_values(["_s", "file_name", "_i"], na_position="first")
    last = df.groupby("id").tail(1)
    return {r["id"]: {c: ("" if pd.isna(r[c]) else r[c]) for c in columns} for _, r in last.iterrows()}


@pytest.mark.parametrize(
    "job,table,columns",
    [
        (jobs.export_users_keyed_json, "user_rows", USER_LANDING_COLUMNS),
        (jobs.export_communities_keyed_json, "community_rows", COMMUNITY_LANDING_COLUMNS),
    ],
)
def test_export_matches_python(spark, odd, job, table, columns):
    got = {r["id"]: dict(r["doc"]) for r in job(spark, odd).collect()}
    assert got == python_export(f"{odd}/{table}.parquet", columns)


def test_last_row_wins_and_empty_is_text(spark, scratch):
    rows = spark.createDataFrame(
        [
            ("new_redditors_2021_10_10-01_00_00_AM.csv", "0", "a", "1"),
            ("new_redditors_2021_10_10-01_00_00_AM.csv", "1", "b", None),
            ("new_redditors_2021_10_10-01_00_00_AM.csv", "2", "a", "3"),
        ],
        "file_name string, _c0 string, id string, subscribers string",
    )
    write_keyed_json(last_row_per_id(rows, ["id", "subscribers"]), scratch + "/out")
    got = {r["id"]: dict(r["doc"]) for r in read_keyed_json(spark, scratch + "/out").collect()}
    assert got == {"a": {"id": "a", "subscribers": "3"}, "b": {"id": "b", "subscribers": ""}}
