"""Each job with an expected-result SQL statement returns exactly that statement's rows."""

from __future__ import annotations

import os

import pytest

from feedhouse import jobs
from feedhouse.oracle import ORACLE_SQL
from tests.compare import diff, duckdb_rows, spark_rows

from tests.conftest import data_dir

JOB_OF = {
    "stage_users": jobs.stage_users_job,
    "stage_communities": jobs.stage_communities_job,
    "stage_posts": jobs.stage_posts_job,
}


def job(name):
    return JOB_OF.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_expected_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    df = job(name)(spark, root)
    cols = df.columns
    extra, missing = diff(spark_rows(df, cols), duckdb_rows(root, ORACLE_SQL[name], cols))
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
