"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from feedhouse.__main__ import job_names, main
from feedhouse.schemas import USER_LANDING_COLUMNS
from feedhouse.session import run_database


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "posts_by_community_day" in names and "load_user_dimension" in names
    assert names == job_names()


def test_runs_a_job(spark, tiny, scratch):
    assert main(["daily_active_authors", tiny, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_loads_csv_files_into_a_lasting_warehouse(spark, scratch, capsys):
    # Made-up increments; both runs share this session's catalog.
    header = "," + ",".join(c for c in USER_LANDING_COLUMNS if c != "own_subscribers")
    command = ["load", "user", f"{scratch}/csv", f"{scratch}/warehouse", run_database("cli")]
    os.mkdir(f"{scratch}/csv")

    def land(stamp, *users):
        lines = [f"{i},{name},,5,t5_{key},{key},1633564799,False,False,False,user,False,/" for i, (key, name) in enumerate(users)]
        with open(f"{scratch}/csv/new_redditors_{stamp}.csv", "w", encoding="utf-8") as out:
            out.write("\n".join([header, *lines]))

    land("2021_10_10-01_00_00_AM", ("a", "u_ann"), ("b", "u_bo"))
    assert main(command) == 0
    land("2021_10_11-01_00_00_AM", ("b", "u_bob"), ("c", "u_cy"))
    assert main([*command, "--day", "2021-10-10"]) == 0
    assert main(command) == 0
    said = [line for line in capsys.readouterr().out.splitlines() if line.startswith("user_dim")]
    assert said == [f"user_dim: {n} files loaded, {rows} rows, 0 rejected" for n, rows in ((1, 2), (0, 2), (1, 3))]
    names = {r["id"]: r["user_name"] for r in spark.table(f"{command[-1]}.user_dim").collect()}
    assert names == {"a": "ann", "b": "bob", "c": "cy"}
