"""Run one batch job, or load landed CSV files, from the command line.

    spark-submit --py-files feedhouse.zip -m feedhouse JOB TABLE_FOLDER OUTPUT
    python -m feedhouse JOB TABLE_FOLDER OUTPUT

``JOB`` is a function name of :mod:`feedhouse.jobs` (``--list`` prints
them); ``OUTPUT`` must not exist yet and gets the result as Parquet.

    python -m feedhouse load ENTITY CSV_FOLDER WAREHOUSE DATABASE [--day YYYY-MM-DD]

merges the files that the warehouse hasn't loaded yet. Its tables are found
again through the session's catalog, which must last, such as a Hive metastore.

    python -m feedhouse catch-up CSV_FOLDER WAREHOUSE DATABASE

makes up for missed nightly runs and prints each one's outcome. This warehouse is
found again from its files and needs no catalog.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from feedhouse import jobs


def job_names() -> list[str]:
    skip = {"new_warehouse"}
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip
    )


def load(argv: list[str]) -> int:
    from pyspark.sql import SparkSession

    from feedhouse.plans.landed import FILES, load_folder
    from feedhouse.sources.warehouse import Warehouse

    parser = argparse.ArgumentParser(prog="feedhouse load", description="Load landed CSV files into a warehouse.")
    parser.add_argument("entity", choices=sorted(FILES))
    parser.add_argument("folder", help="folder of CSV increments")
    parser.add_argument("warehouse", help="root folder of the warehouse")
    parser.add_argument("database", help="catalog database of its tables")
    parser.add_argument("--day", type=date.fromisoformat, help="load this UTC day's files only")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"feedhouse-load-{args.entity}").enableHiveSupport().getOrCreate()
    result = load_folder(Warehouse(spark, args.warehouse, args.database), args.folder, args.entity, args.day)
    print(f"{result.target}: {result.files_loaded} files loaded, {result.rows_after} rows, {result.rejected_count} rejected")
    return 0


def catch_up(argv: list[str]) -> int:
    from pyspark.sql import SparkSession

    from feedhouse.plans import landed
    from feedhouse.sources.warehouse import StoredWarehouse

    parser = argparse.ArgumentParser(prog="feedhouse catch-up", description="Make up for missed nightly runs.")
    parser.add_argument("folder", help="folder of CSV increments")
    parser.add_argument("warehouse", help="root folder of the warehouse")
    parser.add_argument("database", help="folder of its tables in there")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("feedhouse-catch-up").getOrCreate()
    runs = landed.catch_up(StoredWarehouse(spark, args.warehouse, args.database), args.folder)
    for run in runs.orderBy("run_date", "target").toLocalIterator():
        print(f"{run['run_date']} {run['target']}: {run['files_loaded']} files loaded, {run['rows_after']} rows, {run['rejected']} rejected")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["load"]:
        return load(argv[1:])
    if argv[:1] == ["catch-up"]:
        return catch_up(argv[1:])
    parser = argparse.ArgumentParser(prog="feedhouse", description="Run a feedhouse job and write its result.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not (args.job and args.tables and args.output) or args.job not in job_names():
        parser.error("give a job name (see --list), a table folder and an output folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedhouse-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
