"""Session helpers: the shared work folder, scale settings and SQL views."""

from __future__ import annotations

import os
import subprocess
import sys

from feedhouse import session as fs
from feedhouse.sources.tables import read_table, register_views


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = fs.checkpoint_root(spark)
    a, b = fs.run_folder(spark, "job"), fs.run_folder(spark, "job")
    assert a.startswith(root.rstrip("/")) and a != b


def test_scale_settings_are_applied_and_restorable(spark):
    previous = fs.apply_scale_settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m"})
    try:
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "256m"
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_views_expose_tables_to_sql(spark, tiny):
    register_views({"post_rows_view": read_table(spark, tiny, "post_rows")})
    n = spark.sql("SELECT count(*) AS n FROM post_rows_view").first()["n"]
    assert n == read_table(spark, tiny, "post_rows").count()


def test_jobs_run_in_a_session_without_any_setting(tiny, tmp_path):
    code = (
        "from pyspark.sql import SparkSession\n"
        "from feedhouse import jobs\n"
        "spark = SparkSession.builder.config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"assert jobs.posts_by_community_day(spark, {tiny!r}).count() > 0\n"
    )
    repository = os.path.dirname(os.path.dirname(os.path.abspath(fs.__file__)))
    environment = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": repository}
    done = subprocess.run([sys.executable, "-c", code], env=environment, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
