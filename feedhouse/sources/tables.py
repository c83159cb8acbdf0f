"""Input tables stored as Parquet under one folder, ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("user_rows", "community_rows", "post_rows")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landing_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three landing tables by name."""
    return {name: read_table(spark, root, name) for name in LANDING_TABLES}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL text as temporary views named by their keys."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
