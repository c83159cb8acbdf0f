"""Warehouse tables: scan, stage, publish, append and the load log.

A :class:`Warehouse` is a catalog database whose tables are Parquet files
under one root path. Table names follow the star schema: ``user_dim``,
``community_dim``, ``post_fact``, ``author`` and ``load_log``, with staging
tables ``stg_user``, ``stg_community``, ``stg_post`` and ``stg_author``.

A derived table is published by writing its new version to a folder of its
own and then pointing the table at that folder, which is one change in the
catalog: readers see all old rows or all new ones, and a failed write leaves
the table as it was. The names of the increment files that a version took up are
written beside it first, so that a load which stops before it has logged them is
logged later. Old versions stay on disk until ``drop_old_versions`` is called.

The dimensions are stored bucketed (and sorted) by ``id``: merges join and
aggregate them on ``id``, and a bucketed scan already has that
partitioning, so at scale only the increment side is shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from feedhouse.schemas import LOAD_LOG_SCHEMA


# Tables stored bucketed, and their bucket column.
BUCKETED = {"user_dim": "id", "community_dim": "id"}


def _hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it, which may be any that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def _is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has finished."""
    path, fs = _hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)


class Warehouse:
    """Tables of one warehouse database rooted at ``root``.

    ``buckets`` is the bucket count of the dimensions (default: the
    session's shuffle partition count, so joins line up with shuffled
    increments); 0 stores them unbucketed.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "feedhouse", buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) if buckets is None else buckets
        self.last_published_rows = 0
        self._made: dict[str, list[str]] = {}  # folders of each table's versions, from this run
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/{database}.db'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        """Scan a table (the session's current database is left alone)."""
        return self.spark.table(self.name(table))

    def _writer(self, table: str, df: DataFrame, buckets: int | None = None) -> DataFrameWriter:
        column = BUCKETED.get(table)
        buckets = self.buckets if buckets is None else buckets
        if column and buckets > 0 and column in df.columns:
            # One task per bucket writes one file per bucket, instead of every
            # task writing a file for every bucket.
            return (
                df.repartition(buckets, column)
                .write.format("parquet")
                .bucketBy(buckets, column)
                .sortBy(column)
            )
        return df.write.format("parquet")

    def _refresh(self, table: str) -> None:
        # A write issued through another session (a streaming micro-batch
        # runs in its own) leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name(table))

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's schema and rows, as for staging tables;
        ``partition_by`` lays the table out in folders by those columns."""
        writer = self._writer(table, df).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))
        self._refresh(table)
        return self.table(table)

    def create_if_absent(self, table: str, schema) -> None:
        if not self.exists(table):
            self._writer(table, self.spark.createDataFrame([], schema)).saveAsTable(self.name(table))

    def _bucket_count(self, table: str) -> int:
        rows = self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)}").where("col_name = 'Num Buckets'").collect()
        return int(rows[0]["data_type"]) if rows else 0

    def publish(self, table: str, df: DataFrame, replace_schema: bool = False, files: DataFrame | None = None) -> DataFrame:
        """Replace all rows of ``table`` with ``df``, which may read ``table``.

        The new version is written in full before the table is pointed at it.
        ``files`` has the increment files (``file_name``) whose rows it takes up;
        they are logged as loaded into ``table``.
        ``replace_schema`` lets the result's schema replace the target's: the
        table is then swapped for a new one, and put back if that fails.
        """
        version = f"{table}__{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/versions/{version}"
        old = self.exists(table)
        if old and not replace_schema:
            df = df.select(*(F.col(f.name).cast(f.dataType) for f in self.table(table).schema))
            writer = self._writer(table, df, self._bucket_count(table))
        else:
            writer = self._writer(table, df)
        writer.option("path", folder).saveAsTable(self.name(version))
        self.last_published_rows = self.count(version)
        if files is not None:
            files.select("file_name").distinct().write.parquet(f"{folder}_files")
        if old and not replace_schema:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
            self.spark.sql(f"DROP TABLE {self.name(version)}")  # only the name: the files belong to ``table`` now
        elif old:
            before = f"{table}__before_{uuid.uuid4().hex[:12]}"
            self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(before)}")
            try:
                self.spark.sql(f"ALTER TABLE {self.name(version)} RENAME TO {self.name(table)}")
            except Exception:
                self.spark.sql(f"ALTER TABLE {self.name(before)} RENAME TO {self.name(table)}")
                raise
        else:
            self.spark.sql(f"ALTER TABLE {self.name(version)} RENAME TO {self.name(table)}")
        self._refresh(table)
        self._made.setdefault(table, []).append(folder)
        if files is not None:
            self.settle(table)
        return self.table(table)

    def _version_files(self, table: str) -> str | None:
        """The folder naming the files that the table's current version took up."""
        if not self.exists(table):
            return None
        place = self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)}").where("col_name = 'Location'").first()
        return f"{place['data_type']}_files"

    def settle(self, table: str) -> None:
        """Log the files that the table's current version took up, if a load
        stopped between publishing it and logging them."""
        folder = self._version_files(table)
        if folder and _is_written(self.spark, folder):
            fresh = self.spark.read.parquet(folder).join(self.logged_files(table), "file_name", "left_anti")
            if not fresh.isEmpty():
                self.log_files(fresh, table, distinct=False)

    def drop_old_versions(self) -> None:
        """Delete what this object has written and replaced since. Call it when
        nothing reads DataFrames of earlier loads any more."""
        for folders in self._made.values():
            for folder in folders[:-1]:
                for made in (folder, f"{folder}_files"):
                    path, fs = _hadoop_path(self.spark, made)
                    fs.delete(path, True)
            del folders[:-1]

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows by position in the target's column order."""
        if not self.exists(table):
            self._writer(table, df).saveAsTable(self.name(table))
        else:
            df.select(*self.table(table).columns).write.insertInto(self.name(table))
        self._refresh(table)

    def count(self, table: str) -> int:
        return self.table(table).count()

    # load log -------------------------------------------------------------

    def load_log(self) -> DataFrame:
        self.create_if_absent("load_log", LOAD_LOG_SCHEMA)
        return self.table("load_log")

    def logged_files(self, target: str) -> DataFrame:
        """Distinct file names already loaded into ``target``."""
        return self.load_log().where(F.col("target") == target).select("file_name").distinct()

    def log_files(self, files: DataFrame, target: str, distinct: bool = True) -> None:
        """Record the distinct ``file_name`` values of ``files`` as loaded
        (``distinct=False`` when ``files`` already holds each name once)."""
        names = files.select("file_name")
        self.append(
            "load_log",
            (names.distinct() if distinct else names).select(
                "file_name", F.lit(target).alias("target"), F.current_timestamp().alias("loaded_at")
            ),
        )


class StoredWarehouse(Warehouse):
    """A warehouse that needs no catalog: files alone tell what its tables hold.

    Each write of a table makes a new numbered folder under
    ``<root>/<database>/<table>``, which counts from the moment that Spark marks it
    as finished. A table is its last full version and what was appended since. So a
    process that stops leaves every table as it was before or after a write, and the
    next one, on any machine, goes on from there. One process may write at a time.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "feedhouse"):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        self.last_published_rows = 0
        self._made = {}

    def _folder(self, table: str) -> str:
        return f"{self.root}/{self.database}/{table}"

    def _versions(self, table: str) -> list[str]:
        """The finished folders that make up the table, oldest first."""
        pattern, fs = _hadoop_path(self.spark, f"{self._folder(table)}/*/_SUCCESS")
        names = sorted(found.getPath().getParent().getName() for found in fs.globStatus(pattern) or [])
        full = [i for i, name in enumerate(names) if "-full-" in name]
        return names[full[-1] :] if full else []

    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    def _parts(self, table: str) -> list[str]:
        return [f"{self._folder(table)}/{name}" for name in self._versions(table)]

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*self._parts(table))

    def tables_like(self, prefix: str) -> DataFrame | None:
        """All rows of the tables whose names start with ``prefix``, which must have
        the same columns, or None if there is no such table."""
        pattern, fs = _hadoop_path(self.spark, f"{self._folder(prefix)}*/*-full-*/_SUCCESS")
        names = {found.getPath().getParent().getParent().getName() for found in fs.globStatus(pattern) or []}
        return self.spark.read.parquet(*(part for name in sorted(names) for part in self._parts(name))) if names else None

    def _write(self, table: str, df: DataFrame, kind: str, files: DataFrame | None = None) -> DataFrame:
        past = self._versions(table)
        number = int(past[-1].split("-")[0]) + 1 if past else 1
        name = f"{number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        if files is not None:
            files.select("file_name").distinct().write.parquet(f"{self.root}/{self.database}/files_of_{table}/{name}")
        folder = f"{self._folder(table)}/{name}"
        df.write.parquet(folder)
        if kind == "full":
            self._made.setdefault(table, []).append(folder)
        return self.spark.read.parquet(folder)

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's schema and rows; rows are sorted by ``partition_by``
        within files, so that a filter skips most of them."""
        return self._write(table, df.sortWithinPartitions(*partition_by) if partition_by else df, "full")

    def create_if_absent(self, table: str, schema) -> None:
        if not self.exists(table):
            self._write(table, self.spark.createDataFrame([], schema), "full")

    def publish(self, table: str, df: DataFrame, replace_schema: bool = False, files: DataFrame | None = None) -> DataFrame:
        if self.exists(table) and not replace_schema:
            df = df.select(*(F.col(f.name).cast(f.dataType) for f in self.table(table).schema))
        out = self._write(table, df, "full", files)
        self.last_published_rows = out.count()
        if files is not None:
            self.settle(table)
        return out

    def _version_files(self, table: str) -> str | None:
        versions = self._versions(table)
        return f"{self.root}/{self.database}/files_of_{table}/{versions[0]}" if versions else None

    def append(self, table: str, df: DataFrame) -> None:
        if self.exists(table):
            df = df.select(*(F.col(f.name).cast(f.dataType) for f in self.table(table).schema))
        self._write(table, df, "more" if self.exists(table) else "full")
