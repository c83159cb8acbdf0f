"""Keyed JSON export of landed rows.

The export is one JSON object per id, ``{"<id>": {"<column>": "<text>", ...}}``,
one per line, so it is written and read in parallel like any text data
instead of being assembled as one document in memory. The last landed row
of each id wins; values stay text exactly as landed, and NULL becomes "".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions import scalars as S

DOC_TYPE = "map<string, map<string, string>>"


def last_row_per_id(landed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(id, doc)``: the last row in arrival order (stamp, file name, row
    index) of each non-null id, as a column-to-text map."""
    order = F.struct(
        S.stamp_from_file_name("file_name").alias("stamp"),
        F.col("file_name"),
        S.lenient_long("_c0").alias("row_index"),
    )
    doc = F.create_map(*[x for c in columns for x in (F.lit(c), F.coalesce(F.col(c), F.lit("")))])
    return (
        landed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(doc, order).alias("doc"))
    )


def write_keyed_json(docs: DataFrame, path: str) -> None:
    """Write one ``{id: doc}`` JSON object per line to a new folder ``path``."""
    docs.select(F.to_json(F.create_map(F.col("id"), F.col("doc"))).alias("value")).write.text(path)


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as ``(id, doc)`` rows."""
    return spark.read.text(path).select(F.explode(F.from_json("value", DOC_TYPE)).alias("id", "doc"))
