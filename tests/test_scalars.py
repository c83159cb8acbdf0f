"""Lenient readers, epoch days and increment stamps, in every session setting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedhouse.functions import scalars as S


@pytest.fixture(params=[("true", "UTC"), ("false", "Asia/Kolkata")])
def session(spark, request):
    ansi, zone = request.param
    old = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), ("12.0", 12), ("-1.9", -1), (" 7 ", 7), ("+3", 3), ("1e3", None), ("True", None),
     ("junk", None), ("NaN", None), ("", None), (None, None), ("3000000000", None), ("1.", 1)],
)
def test_lenient_int(session, text, expected):
    assert one(session, S.lenient_int, text) == expected


def test_lenient_long_range(session):
    assert one(session, S.lenient_long, "3000000000") == 3000000000
    assert one(session, S.lenient_long, "99999999999999999999") is None


@pytest.mark.parametrize(
    "text,expected",
    [("1.0", 1), ("0", 0), ("True", 1), ("False", 0), ("true", 1), ("FALSE", 0), ("yes", None), (None, None)],
)
def test_flag(session, text, expected):
    assert one(session, S.flag_to_int, text) == expected


@pytest.mark.parametrize("text", ["True", "False", "true"])
def test_plain_flag_rejects_words(session, text):
    assert one(session, S.plain_flag_to_int, text) is None


@pytest.mark.parametrize(
    "text,expected",
    [("1633564799.0", dt.date(2021, 10, 6)), ("1633564799", dt.date(2021, 10, 6)), ("-1", dt.date(1969, 12, 31)),
     ("junk", None), ("9007199254740993", None), (None, None)],
)
def test_epoch_to_date_is_utc(session, text, expected):
    assert one(session, S.epoch_to_date, text) == expected


@pytest.mark.parametrize(
    "name,expected",
    [
        ("comments_2021_10_10-01_05_09_PM.csv", dt.datetime(2021, 10, 10, 13, 5, 9)),
        ("new_redditors_2021_10_10-12_00_00_AM.csv", dt.datetime(2021, 10, 10, 0, 0, 0)),
        ("new_redditors_2021_10_10-12_30_00_PM.csv", dt.datetime(2021, 10, 10, 12, 30, 0)),
        ("popular_subreddits_2021_10_10-11_59_59_AM.csv", dt.datetime(2021, 10, 10, 11, 59, 59)),
        ("broken_2021_02_30-01_00_00_AM.csv", None),
        ("no_stamp.csv", None),
    ],
)
def test_stamp_from_file_name(spark, name, expected):
    got = spark.createDataFrame([(name,)], "v string").select(
        F.unix_seconds(S.stamp_from_file_name("v")).alias("s")
    ).first()["s"]
    want = None if expected is None else int(expected.replace(tzinfo=dt.timezone.utc).timestamp())
    assert got == want


@pytest.mark.parametrize(
    "instant,text",
    [
        (dt.datetime(2021, 10, 10, 13, 5, 9, 987000), "2021_10_10-01_05_09_PM"),
        (dt.datetime(2021, 10, 10, 0, 5, 9), "2021_10_10-12_05_09_AM"),
        (dt.datetime(2021, 10, 10, 12, 0, 0), "2021_10_10-12_00_00_PM"),
    ],
)
def test_increment_stamp_text_round_trips(session, instant, text):
    secs = instant.replace(tzinfo=dt.timezone.utc).timestamp()
    row = session.createDataFrame([(secs,)], "s double").select(
        S.increment_stamp_text(F.timestamp_micros((F.col("s") * 1e6).cast("bigint"))).alias("t")
    ).first()
    assert row["t"] == text


@pytest.mark.parametrize("text,expected", [("u_bob", "bob"), ("bob", "b"), ("u", ""), (None, None)])
def test_strip_name_prefix(session, text, expected):
    assert one(session, S.strip_name_prefix, text) == expected
