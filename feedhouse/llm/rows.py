"""Keep apart, and find again, the rows of a table while a job works on parts of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["row_id", "row_hash"]


def keyed(df: DataFrame, row_id: str, text: str, others: bool = False) -> DataFrame:
    """``row_id`` and a 64-bit hash of the text, which together name a row, and the
    text itself. Rows alike in both are copies and get equal results; rows
    that share an id but not the text are told apart. With ``others``, the
    struct ``row`` holds the columns other than the text."""
    words = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rest = [F.struct(*(f"`{c}`" for c in df.columns if c != text)).alias("row")] if others else []
    return df.select(F.col(f"`{row_id}`").alias("row_id"), F.xxhash64(words).alias("row_hash"), words.alias("text"), *rest)


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the key, in which null ids are equal."""
    return left["row_hash"].eqNullSafe(right["row_hash"]) & left["row_id"].eqNullSafe(right["row_id"])


def attach(rows: DataFrame, found: DataFrame) -> DataFrame:
    """All of ``rows`` with the other columns of ``found``, which has one row
    per key at most."""
    extra = [found[c] for c in found.columns if c not in KEY]
    return rows.join(found, same_row(rows, found), "left").select(*(rows[c] for c in rows.columns), *extra)
