"""Increment CSV files: text survives a round trip; headers align by name."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedhouse.sources.increments import HeaderError, day_glob, read_written_increments, scan_increments, write_csv_files, write_increments
from feedhouse.schemas import POST_LANDING_COLUMNS

# Made-up post rows with awkward text, built for this test.
ODD_TEXTS = [
    "line one\nline two",
    'a "quoted"", word, with commas',
    'path C:\\dir\\" tail',
    "  surrounding spaces  ",
    "naïve café – 東京",
    "null",
    "",
    None,
    "carriage\r\nreturn",
]


def rows(spark):
    data = []
    for i, t in enumerate(ODD_TEXTS):
        vals = {c: None for c in POST_LANDING_COLUMNS}
        vals.update(author=f"a{i}", post_text=t, score=str(i), parent_id="n/a_submissions")
        data.append(("new_submission_2021_10_10-01_05_09_PM.csv", i, *[vals[c] for c in POST_LANDING_COLUMNS]))
    schema = "file_name string, row_index bigint, " + ", ".join(f"{c} string" for c in POST_LANDING_COLUMNS)
    return spark.createDataFrame(data, schema)


def test_round_trip_keeps_text_and_nulls(spark, scratch):
    src = rows(spark)
    write_increments(src, f"{scratch}/inc", "post")
    back = read_written_increments(spark, f"{scratch}/inc", "post")
    got = {int(r["_c0"]): r["post_text"] for r in back.collect()}
    assert got == dict(enumerate(ODD_TEXTS))
    assert {r["file_name"] for r in back.collect()} == {"new_submission_2021_10_10-01_05_09_PM.csv"}


def write_flat(path, header, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for line in lines:
            f.write(line + "\n")


def test_scan_aligns_variant_headers_by_name(spark, scratch):
    # Made-up user increments: one written with own_subscribers, one reordered.
    write_flat(
        os.path.join(scratch, "popular_redditors_2021_10_10-01_00_00_AM.csv"),
        ",user_name,profile_img,subscribers,name,id,created_utc,user_is_subscriber,user_is_contributor,"
        "user_is_moderator,subreddit_type,over18,url",
        ['0,u_ann,img,12,t5_a1,a1,1633564799.0,False,False,,user,True,/user/ann/'],
    )
    write_flat(
        os.path.join(scratch, "new_redditors_2021_10_10-02_00_00_AM.csv"),
        ",user_name,profile_img,own_subscribers,name,id,created_utc,user_is_subscriber,user_is_contributor,"
        "user_is_moderator,subreddit_type,over18,url",
        ['0,u_bo,img,"7",t5_b2,b2,1633564799,True,False,False,user,False,"/user/b,o/"'],
    )
    got = {r["id"]: r for r in scan_increments(spark, [f"{scratch}/*_redditors_*.csv"], "user").collect()}
    assert got["a1"]["subscribers"] == "12" and got["a1"]["own_subscribers"] is None
    assert got["b2"]["own_subscribers"] == "7" and got["b2"]["subscribers"] is None
    assert got["b2"]["url"] == "/user/b,o/"
    assert got["a1"]["file_name"] == "popular_redditors_2021_10_10-01_00_00_AM.csv"
    assert got["a1"]["_c0"] == "0"


def test_rows_without_an_index_are_no_headers(spark, scratch):
    # Made-up rows: no index, and cells spelled like columns.
    header = "," + ",".join(POST_LANDING_COLUMNS)
    name = "comments_2021_10_10-01_00_00_AM.csv"
    write_flat(os.path.join(scratch, name), header, [",score,likes,id,,,,,,,", "1" + "," * 10])
    write_flat(os.path.join(scratch, "comments_2021_10_10-02_00_00_AM.csv"), header, [])
    got = scan_increments(spark, [f"{scratch}/comments_*.csv"], "post").orderBy("_c0").collect()
    assert [(r["file_name"], r["_c0"], r["author"], r["author_flair_text"]) for r in got] == [(name, None, "score", "likes"), (name, "1", None, None)]


def test_files_with_few_columns_align_by_name(spark, scratch):
    # Made-up user increments with three different headers, two of them sparse.
    day = f"{scratch}/new_redditors_2021_10_10"
    write_flat(f"{day}-01_00_00_AM.csv", ",id,name,user_name", ["0,a1,t5_a1,u_ann"])
    write_flat(f"{day}-02_00_00_AM.csv", "url,_c0,mine,id", ["/b,0,x,b2", '"/\n,",1,y'])
    write_flat(f"{day}-03_00_00_AM.csv", "," + ",".join(f"extra_{i}" for i in range(60)) + ",id", ["0" + "," * 61 + "c3"])
    write_flat(f"{day}-04_00_00_AM.csv", ",id,name,user_name", [])
    got = {(r["_c0"], r["id"], r["name"], r["user_name"], r["url"]) for r in scan_increments(spark, [f"{day}-*.csv"], "user").collect()}
    assert got == {("0", "a1", "t5_a1", "u_ann", None), ("0", "b2", None, None, "/b"), ("1", None, None, None, "/\n,"), ("0", "c3", None, None, None)}


def test_a_file_without_a_header_raises(spark, scratch):
    write_flat(f"{scratch}/new_redditors_2021_10_10-01_00_00_AM.csv", ",id,name", ["0,a1,t5_a1"])
    write_flat(f"{scratch}/new_redditors_2021_10_10-02_00_00_AM.csv", "0,b2,t5_b2", ["1,c3,t5_c3"])
    with pytest.raises(HeaderError, match="02_00_00_AM"):
        scan_increments(spark, [f"{scratch}/new_*.csv"], "user")


def test_scan_of_no_match_is_empty(spark, scratch):
    assert scan_increments(spark, [f"{scratch}/comments_2030_01_01-*.csv"], "post").count() == 0


def test_random_text_round_trip(spark, scratch):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Arbitrary text, built for this test: any characters but the NUL-like
    # control used as the reader's null marker and lone surrogates.
    text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00\x01"), max_size=40)
    runs = iter(range(1000))

    @settings(max_examples=4, deadline=None)
    @given(st.lists(st.one_of(st.none(), text), min_size=1, max_size=30))
    def check(values):
        folder = f"{scratch}/rt{next(runs)}"
        data = [("new_submission_2021_10_10-01_05_09_PM.csv", i, *([v] + [None] * (len(POST_LANDING_COLUMNS) - 1)))
                for i, v in enumerate(values)]
        schema = "file_name string, row_index bigint, " + ", ".join(f"{c} string" for c in POST_LANDING_COLUMNS)
        write_increments(spark.createDataFrame(data, schema), folder, "post")
        back = read_written_increments(spark, folder, "post")
        got = {int(r["_c0"]): r[POST_LANDING_COLUMNS[0]] for r in back.collect()}
        assert got == dict(enumerate(values))

    check()


def test_increments_written_again_replace_themselves(spark, scratch):
    # Made-up names with characters that folder names can't hold, one long file, and no name at all.
    names = ["comments_2021_10_10-01_00_00_AM.csv", "a b é%41 'x'#1*?=[^.csv", "東:\\{}.csv", None]
    data = spark.range(30_000).withColumn("name", F.array(*map(F.lit, names))[(F.greatest(F.col("id"), F.lit(29_900)) % 4).cast("int")])
    data = data.select(F.col("name").alias("file_name"), F.col("id").alias("row_index"), *(F.col("id").cast("string").alias(c) for c in POST_LANDING_COLUMNS))
    for _ in range(2):
        write_increments(data, f"{scratch}/inc", "post")
    back = read_written_increments(spark, f"{scratch}/inc", "post")
    want = {(r[0], str(r[1]), str(r[1])) for r in data.select("file_name", "row_index").collect()}
    got = back.select("file_name", "_c0", "author").collect()
    assert len(got) == 30_000 and {tuple(r) for r in got} == want
    write_increments(data.limit(0), f"{scratch}/inc", "post", mode="overwrite")
    assert read_written_increments(spark, f"{scratch}/inc", "post").isEmpty()


def test_day_is_found_in_one_listing(spark, scratch):
    # Made-up files of two feeds and two days.
    for name in ("comments_2021_10_10", "new_submission_2021_10_10", "comments_2021_10_11", "popular_submission_2021_10_10"):
        write_flat(f"{scratch}/{name}-01_00_00_AM.csv", "," + ",".join(POST_LANDING_COLUMNS), ["0" + "," * 10])
    globs = day_glob(scratch, ["comments", "new_submission"], "2021-10-10")
    assert len(globs) == 1
    found = {r["file_name"] for r in scan_increments(spark, globs, "post").collect()}
    assert found == {"comments_2021_10_10-01_00_00_AM.csv", "new_submission_2021_10_10-01_00_00_AM.csv"}


def test_many_files_share_their_tasks(spark, scratch):
    # Made-up increments of a row each, one with a name that needs a folder of its own.
    name = F.when(F.col("id") == 7, "comments_a%41 b.csv").otherwise(F.format_string("comments_%03d.csv", "id"))
    data = spark.range(150).select(name.alias("file_name"), F.lit("0").alias("_c0"), *(F.col("id").cast("string").alias(c) for c in POST_LANDING_COLUMNS))
    write_csv_files(data, f"{scratch}/inc", POST_LANDING_COLUMNS, flat=True)
    os.makedirs(f"{scratch}/inc/old")
    for other in ("old/comments_1.csv", "new_submission_1.csv"):
        write_flat(f"{scratch}/inc/{other}", "no header", [])
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("many files", "scan")
    try:
        found = scan_increments(spark, [f"{scratch}/inc"], "post", names=r"comments_[^/]*\.csv")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, data.collect()))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = {stage for job in tracker.getJobIdsForGroup("many files") for stage in tracker.getJobInfo(job).stageIds}
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages if tracker.getStageInfo(stage)) < 50


def test_columns_beyond_many_others_are_found(spark, scratch):
    # Made-up header whose only known column comes after 200 others, some without a name.
    write_flat(f"{scratch}/comments_1.csv", ",".join(["_c0", *(f"extra_{i}" if i % 3 else "" for i in range(200)), "author"]), ["5" + "," * 201 + "ann"])
    assert [(r["_c0"], r["author"]) for r in scan_increments(spark, [f"{scratch}/*.csv"], "post").collect()] == [("5", "ann")]
