"""Landed increment files as CSV: scan and sink.

An increment is one header CSV file per fetched page, named
``<feed>_<entity>_<yyyy_MM_dd-hh_mm_ss_AM|PM>.csv``, whose first column is the
zero-based row index (read back as ``_c0``). Every value is text.

The writer lays each increment out as its own ``file_name=<name>``
directory, so a page's rows always land in one file, and reading the root
back yields the ``file_name`` column through partition discovery. The reader
also accepts flat folders of named files, taking ``file_name`` from the file
metadata. Text with newlines, quotes, commas, backslashes, surrounding spaces
and non-ASCII characters survives the round trip, and an empty string stays
distinct from NULL.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pa_csv
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.schemas import LANDING_COLUMNS
from feedhouse.session import run_folder, settings
from feedhouse.sources.warehouse import _hadoop_path

# A NULL cell is written unquoted and empty, an empty string as "" (quoted);
# on read an unquoted empty cell maps to this token, which no text holds, so
# the two stay apart.
_NULL_TOKEN = "\u0001"

# Characters that Spark reads as %XX in the folder name of a partition.
_ESCAPED = {ord(c): f"%{ord(c):02X}" for c in [*map(chr, range(1, 32)), *"\"#%'*/:=?\\\x7f{[]^"]}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": _NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_increments(rows: DataFrame, root: str, entity: str, mode: str = "append") -> None:
    """Write landed rows as one header CSV increment per ``file_name``.

    ``rows`` holds ``file_name``, ``row_index`` and the landing columns of
    ``entity``. The row index becomes the first column (see :func:`write_csv_files`).
    """
    columns = LANDING_COLUMNS[entity]
    if entity == "user":
        columns = [c for c in columns if c != "own_subscribers"]
    write_csv_files(rows.withColumn("_c0", F.col("row_index").cast("string")), root, columns, mode)


def write_csv_files(rows: DataFrame, root: str, columns: list[str], mode: str = "append", flat: bool = False) -> None:
    """Write ``_c0`` and ``columns`` as one CSV file with a header per ``file_name``.

    Rows are hash-partitioned by file, so that one task writes each file, sorted by
    row index. On a mounted file system Spark's writer starts a process for every
    file and folder, to set its mode, and then moves all files in one thread. There
    the tasks write the files themselves; a file written again replaces itself, as
    after a retry. With ``flat``, they put them straight into ``root``, if their names
    allow it, which spares a folder for each.
    """
    out = rows.select("file_name", *(F.col(c).cast("string") for c in ("_c0", *columns)))
    ordered = out.repartition("file_name").sortWithinPartitions("file_name", F.col("_c0").try_cast("bigint"))
    path, fs = _hadoop_path(rows.sparkSession, root)
    mounted = fs.getUri().getScheme() == "file"
    # Without rows, this readies the folder as ``mode`` says.
    first = rows.sparkSession.createDataFrame([], out.schema) if mounted else ordered
    first.write.mode(mode).options(**CSV_WRITE_OPTIONS).partitionBy("file_name").csv(root)
    if mounted:
        ordered.mapInArrow(_file_writer(path.toUri().getPath(), flat), "files long").agg(F.sum("files")).collect()


def _file_writer(folder: str, flat: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows that are sorted by file to ``<folder>/file_name=<name>/rows.csv``, or
    to ``<folder>/<name>`` if ``flat`` and the name is one that Spark reads unchanged."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, current, place, target, writer = 0, None, "", "", None

        def finish() -> None:
            if writer is not None:
                writer.close()
                os.replace(f"{place}/.rows-{attempt}", f"{place}/{target}")

        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            names, cells = batch.column(0), batch.select(batch.schema.names[1:])
            runs = pc.run_end_encode(names)
            start = 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                if writer is None or name != current:
                    finish()
                    files, current = files + 1, name
                    if flat and name and name == name.translate(_ESCAPED) and name[0] not in "._":
                        place, target = folder, name
                    else:
                        place, target = f"{folder}/file_name={(name or '__HIVE_DEFAULT_PARTITION__').translate(_ESCAPED)}", "rows.csv"
                        os.makedirs(place, exist_ok=True)
                    writer = pa_csv.CSVWriter(f"{place}/.rows-{attempt}", cells.schema)
                writer.write_batch(cells.slice(start, end - start))
                start = end
        finish()
        yield pa.record_batch({"files": pa.array([files], pa.int64())})

    return write


def read_written_increments(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Read increments written by :func:`write_increments` as landed rows."""
    columns = LANDING_COLUMNS[entity]
    written = [c for c in columns if not (entity == "user" and c == "own_subscribers")]
    schema = T.StructType(
        [T.StructField("_c0", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in written]
        + [T.StructField("file_name", T.StringType())]
    )
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(root)
    return df.select("file_name", "_c0", *[F.col(c) if c in written else F.lit(None).cast("string").alias(c) for c in columns])


class HeaderError(ValueError):
    """The first row of an increment file names no column of its entity."""


# For very many small files: a few larger tasks list and read them.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "256k", "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100"}


def scan_increments(spark: SparkSession, paths: list[str], entity: str, names: str | None = None) -> DataFrame:
    """Scan increment files by path or glob, aligning columns by header name.

    Files written by different tool versions may order or name their columns
    differently or leave some out (a user feed once wrote ``own_subscribers`` for
    ``subscribers``). The first row of each file is its header; a file whose first
    row names no landing column raises :class:`HeaderError`. Columns that a file
    doesn't have are null and those with other names are left out. The row index
    ``_c0`` is the column of that name or without one. A pattern that matches no
    file, and files without any row, give an empty result.

    With ``names``, a regular expression, ``paths`` are folders, of which the files
    with such names are read. Each folder is listed once, where a glob looks up each
    file that it matches. Every file is opened once: its rows are kept as Parquet
    under the checkpoint folder, and the result reads those.
    """
    columns = LANDING_COLUMNS[entity]
    with settings(spark, SMALL_FILES):
        width = 3 * len(columns)
        while True:
            try:
                rows = _aligned_rows(spark, paths, columns, names, width)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return spark.createDataFrame([], schema=_landing_struct(columns))
            faults = rows.where("fault is not null").agg(F.max("width").alias("width"), F.min("fault").alias("path")).first()
            if not faults["path"]:
                return rows.drop("fault", "width")
            if not faults["width"]:
                raise HeaderError(f"{faults['path']} has no header: its first row names none of {', '.join(columns)}")
            width = 4 * faults["width"]


def _aligned_rows(spark: SparkSession, paths: list[str], columns: list[str], names: str | None, width: int) -> DataFrame:
    """The files' rows, written down, and a row with its path as ``fault`` for each file
    without a header, or whose header may have more than ``width`` cells."""
    schema = T.StructType([T.StructField(f"cell_{i}", T.StringType()) for i in range(width)])
    reader = spark.read.options(**CSV_READ_OPTIONS | {"header": "false", "inputBufferSize": "65536"}).schema(schema)
    path = F.col("_metadata.file_path")
    if names is None:
        found = reader.csv(paths)
    else:
        folders = "|".join(rf"\Q{_raw_path(spark, p)}\E" for p in paths)
        # Spark applies this to its listing, before it opens any file.
        found = reader.option("recursiveFileLookup", "true").csv(paths)
        found = found.where(path.rlike(rf"^[^/]*(//[^/]*)?({folders})/(file_name=)?({names})(/[^/]*)?$"))
    folder = f"{run_folder(spark, 'scan_increments')}/rows"
    out = T.StructType([*_landing_struct(columns), T.StructField("fault", T.StringType()), T.StructField("width", T.LongType())])
    found.select(path.alias("path"), *schema.names).mapInArrow(_aligner(columns), out).write.parquet(folder)
    return spark.read.schema(out).parquet(folder)


def _raw_path(spark: SparkSession, folder: str) -> str:
    path, fs = _hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().getRawPath().rstrip("/")


def _name_in(path: str) -> str:
    """The increment's name. One written by write_increments may sit in a file_name=<name> folder."""
    folder, name = path.rsplit("/", 2)[-2:]
    return unquote(unquote(folder.removeprefix("file_name="))) if folder.startswith("file_name=") else unquote(name)


def _aligner(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns files' cells into landing columns, by the names in each file's first row.
    A file is never split, so its rows come one after another."""
    names = ["file_name", "_c0", *columns, "fault", "width"]

    def layout(head: list[str]) -> list[int | None]:
        index = next((head.index(n) for n in ("_c0", "") if n in head), None)
        return [index, *(head.index(c) if c in head else None for c in columns)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places = None, []
        for batch in batches:
            cells, runs = batch.columns[1:], pc.run_end_encode(batch.column(0))
            paths, ends = runs.values.to_pylist(), runs.run_ends.to_pylist()
            file_names = pc.run_end_decode(pa.RunEndEncodedArray.from_arrays(runs.run_ends, pa.array(map(_name_in, paths), pa.string())))
            kept, parts, start = np.ones(len(batch), bool), [], 0
            for path, end in zip(paths, ends, strict=True):
                if path != current:
                    current, kept[start] = path, False
                    head = [(cell[start].as_py() or "").lstrip("\ufeff") for cell in cells]
                    wide = len(head) if any(head[-len(columns) :]) else None
                    places = layout(head)
                    if wide or not set(head) & set(columns):
                        fault = {"fault": [path], "width": [wide]}
                        yield pa.record_batch([pa.array(fault.get(n, [None]), pa.int64() if n == "width" else pa.string()) for n in names], names)
                if parts and parts[-1][1] == places:
                    parts[-1][2] = end
                else:
                    parts.append([start, places, end])
                start = end
            # Files with the same header stay together.
            for start, at, end in parts:
                none = pa.nulls(end - start, pa.string())
                found = [file_names.slice(start, end - start), *(none if i is None else cells[i].slice(start, end - start) for i in at)]
                rows = pa.record_batch([*found, none, pa.nulls(end - start, pa.int64())], names)
                yield rows.filter(pa.array(kept[start:end]))

    return align


def _landing_struct(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in ["file_name", "_c0", *columns]])


def day_glob(root: str, prefixes: list[str], day: str, nested: bool = False) -> list[str]:
    """A glob selecting one UTC day's increments of the given name prefixes,
    e.g. ``day_glob(root, ['comments'], '2021-10-10')``; ``nested`` selects
    the ``file_name=<name>`` folders written by :func:`write_increments`.
    All prefixes share one pattern, since each pattern lists the whole folder."""
    names = f"{{{','.join(prefixes)}}}_{day.replace('-', '_')}-*"
    return [f"{root}/file_name={names}/*.csv" if nested else f"{root}/{names}.csv"]
