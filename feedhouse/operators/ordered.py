"""Ordered scans per key that stay distributed when one key is hot.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one
task. When one key holds a large share of the rows (one author writes a
tenth of all posts, one user id appears in most increments) that task
becomes the whole job. The helpers here split each key further by a
``bucket`` column that is non-decreasing along ``order`` (for example the
day of a timestamp, or a file), run the window inside each
``(key, bucket)``, and stitch buckets together through a per-bucket
summary, which has one row per ``(key, bucket)`` and is tiny next to the rows.

With an empty ``key`` the helpers number or scan the whole table; the
summary window then runs on one row per bucket only, never on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left join on ``cols`` where NULL matches NULL, keeping one copy of ``cols``.

    Columns that are never NULL are compared plainly, since a null-safe test would
    shuffle rows anew that already lie together by them."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) if left.schema[c].nullable else F.col(c) == F.col(f"_r_{c}") for c in cols]
    return left.join(r, on=cond, how="left").drop(*[f"_r_{c}" for c in cols])


def _summary_window(key: Sequence[str], bucket: str) -> Window:
    w = Window.partitionBy(*key) if key else Window.partitionBy()
    return w.orderBy(F.col(bucket).asc_nulls_first())


def previous_value(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``
    (NULL for the first row of a key)."""
    inner = Window.partitionBy(*key, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    last_in_bucket = (
        df.groupBy(*key, bucket)
        .agg(F.max_by(F.col(value), _order_struct(order)).alias("_bucket_last"))
        .withColumn("_carry", F.lag("_bucket_last").over(_summary_window(key, bucket)))
        .drop("_bucket_last")
    )
    scanned = df.withColumn("_pos", F.row_number().over(inner)).withColumn("_lag", F.lag(value).over(inner))
    joined = join_null_safe(scanned, last_in_bucket, [*key, bucket])
    return joined.withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_pos", "_lag", "_carry"
    )


def next_value(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order``
    (NULL for the last row of a key)."""
    inner = Window.partitionBy(*key, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    first_in_bucket = (
        df.groupBy(*key, bucket)
        .agg(F.min_by(F.col(value), _order_struct(order)).alias("_bucket_first"))
        .withColumn("_carry", F.lead("_bucket_first").over(_summary_window(key, bucket)))
        .drop("_bucket_first")
    )
    scanned = (
        df.withColumn("_pos", F.row_number().over(inner))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key, bucket)))
        .withColumn("_lead", F.lead(value).over(inner))
    )
    joined = join_null_safe(scanned, first_in_bucket, [*key, bucket])
    return joined.withColumn(out, F.when(F.col("_pos") == F.col("_n"), F.col("_carry")).otherwise(F.col("_lead"))).drop(
        "_pos", "_n", "_lead", "_carry"
    )


def running_total(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per key in ``order``.

    With ``value`` a constant 1 column this is ``row_number``; with a 0/1
    flag it numbers segments (sessions, versions).
    """
    inner = (
        Window.partitionBy(*key, bucket)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = (
        df.groupBy(*key, bucket)
        .agg(F.sum(value).alias("_bucket_sum"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_bucket_sum").over(
                    _summary_window(key, bucket).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_bucket_sum")
    )
    scanned = df.withColumn("_within", F.sum(value).over(inner))
    joined = join_null_safe(scanned, offsets, [*key, bucket])
    return joined.withColumn(out, (F.col("_within") + F.col("_offset")).cast("bigint")).drop("_within", "_offset")


def last_known(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the same key up to and including
    each row in ``order`` (NULL if there is none yet)."""
    inner = (
        Window.partitionBy(*key, bucket)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    before = _summary_window(key, bucket).rowsBetween(Window.unboundedPreceding, -1)
    known = (
        df.groupBy(*key, bucket)
        .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), _order_struct(order))).alias("_bucket_last"))
        .withColumn("_carry", F.last("_bucket_last", ignorenulls=True).over(before))
        .drop("_bucket_last")
    )
    joined = join_null_safe(df.withColumn("_within", F.last(value, ignorenulls=True).over(inner)), known, [*key, bucket])
    return joined.withColumn(out, F.coalesce("_within", "_carry")).drop("_within", "_carry")


def greatest_before(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the same key before each row in
    ``order`` (NULL for the first row)."""
    inner = (
        Window.partitionBy(*key, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    )
    before = _summary_window(key, bucket).rowsBetween(Window.unboundedPreceding, -1)
    peaks = (
        df.groupBy(*key, bucket)
        .agg(F.max(value).alias("_bucket_max"))
        .withColumn("_carry", F.max("_bucket_max").over(before))
        .drop("_bucket_max")
    )
    joined = join_null_safe(df.withColumn("_within", F.max(value).over(inner)), peaks, [*key, bucket])
    return joined.withColumn(out, F.greatest("_within", "_carry")).drop("_within", "_carry")
