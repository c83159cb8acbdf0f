"""Reporting queries over staged posts, communities and users.

Every function takes DataFrames (staged rows or warehouse tables) and
returns a DataFrame; reading inputs is left to the caller. Aggregations
combine partially on the map side, so a hot author or community is reduced
locally before any shuffle. Joins between facts and dimension-sized tables
pre-aggregate the fact side first where the report allows, so a hot join
key carries counts rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions import scalars as S
from feedhouse.operators.joins import join_small
from feedhouse.operators.ordered import previous_value, running_total
from feedhouse.operators.staging import arrival_key
from feedhouse.session import checkpoint_root

DELETED = "[deleted]"


def real_author(c: str = "author") -> Column:
    """The author when it names a person: not NULL and not '[deleted]'."""
    return F.when(F.col(c) != DELETED, F.col(c))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# --- posts per community and day ---------------------------------------------------------


def posts_by_community_day(posts: DataFrame) -> DataFrame:
    """Submissions, comments, score and distinct real authors per community
    and creation day. Every staged row is one observation."""
    return (
        posts.where(F.col("subreddit_id").isNotNull() & F.col("created_date").isNotNull())
        .groupBy("subreddit_id", "created_date")
        .agg(
            _count_if(F.col("kind") == "submission").alias("submissions"),
            _count_if(F.col("kind") == "comment").alias("comments"),
            _sum0("score").alias("total_score"),
            F.count_distinct(real_author()).alias("authors"),
        )
    )


def top_communities_daily(posts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` communities by total score for each creation day.

    Ties go to more posts, then the smaller id. The per-day ranking is a
    window limited to ``top`` rows, which Spark evaluates as a partial top-k
    before the shuffle.
    """
    daily = posts_by_community_day(posts).withColumn("posts", F.col("submissions") + F.col("comments"))
    w = Window.partitionBy("created_date").orderBy(
        F.col("total_score").desc(), F.col("posts").desc(), F.col("subreddit_id").asc()
    )
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("created_date", F.col("rank").cast("int"), "subreddit_id", "total_score", "posts")
    )


def daily_active_authors(posts: DataFrame) -> DataFrame:
    """Posts, exact distinct real authors and '[deleted]' rows per creation day."""
    return (
        posts.where(F.col("created_date").isNotNull())
        .groupBy("created_date")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct(real_author()).alias("authors"),
            _count_if(F.col("author") == DELETED).alias("deleted"),
        )
    )


def approx_distinct_authors_daily(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct real authors per creation day estimated with an HLL sketch.

    With ``lg_config_k`` 14 the standard error is about 0.8%, so a 5% bound
    sits beyond six standard errors; small days stay in the sketch's exact
    list mode. Sketches merge, so day sketches can be kept and unioned over
    any history without rescanning it.
    """
    return (
        posts.where(F.col("created_date").isNotNull())
        .groupBy("created_date")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.hll_sketch_agg(real_author(), lg_config_k).alias("_sketch"),
        )
        .select("created_date", "posts", F.hll_sketch_estimate("_sketch").cast("double").alias("authors_estimate"))
    )


# --- authors -----------------------------------------------------------------------------


def author_activity(posts: DataFrame) -> DataFrame:
    """Per real author: posts by kind, score, first and last day, active days
    and communities reached."""
    return (
        posts.where(real_author().isNotNull())
        .groupBy("author")
        .agg(
            _count_if(F.col("kind") == "submission").alias("submissions"),
            _count_if(F.col("kind") == "comment").alias("comments"),
            _sum0("score").alias("total_score"),
            F.min("created_date").alias("first_day"),
            F.max("created_date").alias("last_day"),
            F.count_distinct("created_date").alias("active_days"),
            F.count_distinct("subreddit_id").alias("communities"),
        )
    )


def approx_top_authors(posts: DataFrame, threshold: float = 0.01, slack: float = 0.0025) -> DataFrame:
    """Authors writing at least ``threshold`` of all posts.

    Counts are exact: a grouped count with map-side combining already sends
    at most one partial count per author and partition through the shuffle,
    so a hot author costs nothing extra. Authors are reported from
    ``threshold - slack`` of all posts, inside the band the report allows.
    """
    n = posts.count()
    counts = posts.where(real_author().isNotNull()).groupBy("author").agg(F.count(F.lit(1)).alias("posts"))
    return counts.where(F.col("posts") >= F.lit(n * (threshold - slack))).select(
        "author",
        F.col("posts").cast("double").alias("posts_estimate"),
        (F.col("posts") / F.lit(float(max(n, 1)))).alias("share"),
    )


def author_sessions(posts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each real author's posts into sessions.

    A session starts at an author's first post and wherever the gap to the
    previous post exceeds ``gap_seconds``; equal times stay together. The
    ordered scan is bucketed by UTC day (see
    :mod:`feedhouse.operators.ordered`), so a prolific author is spread over
    many tasks rather than sorted in one.
    """
    rows = posts.where(real_author().isNotNull() & F.col("created_ts").isNotNull()).select(
        "author",
        "subreddit_id",
        F.unix_seconds("created_ts").alias("t"),
        F.floor(F.unix_seconds("created_ts") / S.SECONDS_PER_DAY).alias("day"),
    )
    prev = previous_value(rows, ["author"], ["t"], "day", "t", "prev_t")
    flagged = prev.withColumn(
        "opens", F.when(F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > gap_seconds), 1).otherwise(0)
    ).withColumn("continues", 1 - F.col("opens"))
    # Among rows with equal times the opening row counts first, so all of
    # them fall in the session it opens.
    numbered = running_total(flagged, ["author"], ["t", "continues"], "day", "opens", "session")
    return numbered.groupBy("author", "session").agg(
        F.timestamp_seconds(F.min("t")).alias("session_start"),
        F.timestamp_seconds(F.max("t")).alias("session_end"),
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("subreddit_id").alias("communities"),
    ).drop("session")


def account_age_at_post(posts: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Posts by the author's account age on the posting day.

    The account date is the earliest creation day among user dimension rows
    of that name. Posts are first reduced to one row per (author, day), so
    the join carries counts instead of rows and a hot author is one row per
    day.
    """
    accounts = (
        user_dim.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.min("created_date").alias("account_date"))
        .where(F.col("account_date").isNotNull())
    )
    per_day = (
        posts.where(F.col("created_date").isNotNull() & F.col("author").isNotNull())
        .groupBy("author", "created_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    age = F.datediff("created_date", "account_date")
    band = (
        F.when(age < 0, "before_account")
        .when(age < 30, "0-29")
        .when(age < 365, "30-364")
        .when(age < 1825, "365-1824")
        .otherwise("1825+")
    )
    return (
        join_small(per_day, accounts, per_day.author == accounts.user_name, "inner")
        .withColumn("band", band)
        .groupBy("band")
        .agg(F.sum("n").cast("bigint").alias("posts"), F.count_distinct("author").alias("authors"))
    )


# --- submissions and comments ------------------------------------------------------------


def comments_per_submission(posts: DataFrame) -> DataFrame:
    """Per submission URL: observations, landed comments on it, top-level
    comments and distinct commenters. Both sides are aggregated by URL
    before they are joined."""
    subs = (
        posts.where((F.col("kind") == "submission") & F.col("post_url").isNotNull())
        .groupBy("post_url")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min_by("subreddit_id", arrival_key()).alias("subreddit_id"),
        )
    )
    comments = (
        posts.where((F.col("kind") == "comment") & F.col("post_url").isNotNull())
        .groupBy("post_url")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            _count_if(F.col("parent_id").startswith("t3_")).alias("top_level"),
            F.count_distinct(real_author()).alias("commenters"),
        )
    )
    return subs.join(comments, "post_url", "left").select(
        "post_url",
        "subreddit_id",
        "observations",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("comments", "top_level", "commenters")],
    )


def top_submissions_per_community(posts: DataFrame, top: int = 3) -> DataFrame:
    """Each community's ``top`` submissions by best observed score.

    A submission is a (community, URL); its title comes from the row with
    the best score, ties going to the latest arrival.
    """
    subs = posts.where(
        (F.col("kind") == "submission")
        & F.col("subreddit_id").isNotNull()
        & F.col("post_url").isNotNull()
        & F.col("score").isNotNull()
    )
    best = subs.groupBy("subreddit_id", "post_url").agg(
        F.max("score").alias("best_score"),
        F.max_by("post_text", F.struct("score", "stamp", "file_name", "row_index")).alias("title"),
    )
    w = Window.partitionBy("subreddit_id").orderBy(F.col("best_score").desc(), F.col("post_url").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("subreddit_id", F.col("rank").cast("int"), "post_url", "best_score", "title")
    )


def submission_score_trajectory(posts: DataFrame) -> DataFrame:
    """Per submission URL: observations, first and last stamp and score in
    arrival order, best score and the feeds it was seen in."""
    order = arrival_key()
    return (
        posts.where((F.col("kind") == "submission") & F.col("post_url").isNotNull())
        .groupBy("post_url")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min_by("stamp", order).alias("first_stamp"),
            F.max_by("stamp", order).alias("last_stamp"),
            F.min_by("score", order).alias("first_score"),
            F.max_by("score", order).alias("last_score"),
            F.max("score").alias("max_score"),
            F.array_sort(F.collect_set(S.feed_of_file("file_name"))).alias("feeds"),
        )
    )


def reply_thread_depth(landed: DataFrame) -> DataFrame:
    """Size and depth of each comment thread, from landed comment rows with
    their own ids.

    Rows with the same id are one comment with its latest values; a row
    without an id is a comment of its own. A comment is one deeper than the
    one it answers, at depth 2 if that never landed, and at depth 1 if it
    answers the submission. Comments in a loop of parents have no depth.

    Every round doubles how far up each comment has looked, so the number of
    rounds grows with the logarithm of the deepest exchange.
    """
    checkpoint_root(landed.sparkSession)
    rows = landed.dropDuplicates(["file_name", "_c0"]).withColumn("row_index", F.col("_c0").cast("bigint"))
    rows = rows.withColumn("stamp", S.stamp_from_file_name("file_name"))
    values = F.struct("link_id", "parent_id")
    named = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(values, arrival_key()).alias("v")).select("id", "v.*")
    comments = named.unionByName(rows.where(F.col("id").isNull()).select("id", "link_id", "parent_id"))
    answers = F.col("parent_id").startswith("t1_")
    parents = named.select(F.col("id").alias("up"))
    comments = comments.withColumn("up", F.when(answers, F.substring("parent_id", 4, 1 << 30)))
    known = comments.join(parents.withColumn("landed", F.lit(True)), "up", "left").select(
        "id",
        "link_id",
        F.coalesce(F.col("parent_id").startswith("t3_"), F.lit(False)).alias("top_level"),
        (F.col("up").isNotNull() & F.col("landed").isNull()).alias("missing"),
        F.when(F.col("landed"), F.col("up")).alias("up"),
        # depth below ``up``, or below nothing once ``up`` is null
        F.when(F.col("up").isNotNull() & F.col("landed").isNull(), 2).otherwise(1).cast("bigint").alias("depth"),
    ).checkpoint()
    for _ in range(known.count().bit_length() + 1):
        climbing = known.where(F.col("up").isNotNull())
        if climbing.isEmpty():
            break
        above = known.where(F.col("id").isNotNull()).select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more")
        )
        climbed = climbing.join(above, "up").select(
            "id", "link_id", "top_level", "missing", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth")
        )
        known = known.where(F.col("up").isNull()).unionByName(climbed).checkpoint()
    return known.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("comments"),
        _count_if(F.col("top_level")).alias("top_level"),
        _count_if(F.col("missing")).alias("missing_parents"),
        F.max(F.when(F.col("up").isNull(), F.col("depth"))).alias("depth"),
    )


def title_word_counts(posts: DataFrame) -> DataFrame:
    """Word occurrences and titles per lower-cased word of submission titles.

    A word is a maximal run of Unicode letters, combining marks and decimal
    digits; everything else separates words. Each title gives its words and,
    marked as such, its distinct words, so a task holds one count per word
    rather than one per title and word.
    """
    words = F.transform(F.regexp_extract_all("post_text", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0), F.lower)
    titles = posts.where((F.col("kind") == "submission") & F.col("post_text").isNotNull()).select(words.alias("words"))
    marked = F.array(F.struct(F.lit(False).alias("once"), F.col("words")), F.struct(F.lit(True).alias("once"), F.array_distinct("words").alias("words")))
    found = titles.select(F.inline(marked)).select("once", F.explode("words").alias("word"))
    return found.groupBy("word").agg(F.count_if(~F.col("once")).alias("occurrences"), F.count_if("once").alias("titles"))


def link_domain_counts(posts: DataFrame) -> DataFrame:
    """Submission rows, distinct URLs and communities per lower-cased link host."""
    subs = posts.where(
        (F.col("kind") == "submission") & F.col("post_url").isNotNull() & F.col("post_url").contains("://")
    )
    return (
        subs.withColumn("host", F.lower(F.regexp_extract("post_url", r"://([^/?#:]*)", 1)))
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("post_url").alias("urls"),
            F.count_distinct("subreddit_id").alias("communities"),
        )
    )


def flair_usage(posts: DataFrame) -> DataFrame:
    """Posts and distinct real authors per community and exact flair text."""
    return (
        posts.where(F.col("subreddit_id").isNotNull() & F.col("author_flair_text").isNotNull())
        .groupBy("subreddit_id", F.col("author_flair_text").alias("flair"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(real_author()).alias("authors"))
    )


def hourly_activity_profile(posts: DataFrame) -> DataFrame:
    """Posts per community and UTC hour of day, with each hour's share."""
    hourly = (
        posts.where(F.col("subreddit_id").isNotNull() & F.col("created_ts").isNotNull())
        .groupBy("subreddit_id", S.utc_hour_of_day("created_ts").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    total = F.sum("posts").over(Window.partitionBy("subreddit_id"))
    return hourly.withColumn("share", F.col("posts") / total)


def late_post_rows(posts: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Rows created more than ``late_hours`` before their file's stamp
    ('late') or after it ('ahead')."""
    lateness = (F.unix_micros("stamp") - F.unix_micros("created_ts")) / F.lit(3600.0 * 1e6)
    return (
        posts.where(F.col("created_ts").isNotNull() & F.col("stamp").isNotNull())
        .withColumn("lateness_hours", lateness)
        .withColumn(
            "category",
            F.when(F.col("lateness_hours") > late_hours, "late").when(F.col("lateness_hours") < 0, "ahead"),
        )
        .where(F.col("category").isNotNull())
        .select("file_name", "row_index", "kind", "subreddit_id", "created_ts", "stamp", "lateness_hours", "category")
    )


# --- score distributions -----------------------------------------------------------------


def score_percentiles(posts: DataFrame) -> DataFrame:
    """Exact nearest-rank score percentiles per community.

    ``percentile_disc`` keeps a count per distinct score, so its state grows
    with the number of distinct scores, not rows, and merges across
    partitions.
    """
    return (
        posts.where(F.col("subreddit_id").isNotNull() & F.col("score").isNotNull())
        .groupBy("subreddit_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            *[
                F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY score)").cast("int").alias(name)
                for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))
            ],
            F.max("score").alias("max_score"),
        )
    )


def approx_score_quantiles(posts: DataFrame, k: int = 2000) -> DataFrame:
    """Score percentiles per community from a KLL sketch.

    With ``k`` 2000 the sketch's rank error is well under 1% of the rows,
    and a community with fewer than ``k`` scores is kept exactly, so small
    communities get the exact nearest-rank value. The sketches are
    mergeable partial aggregates.
    """
    sketches = (
        posts.where(F.col("subreddit_id").isNotNull() & F.col("score").isNotNull())
        .groupBy("subreddit_id")
        .agg(F.count(F.lit(1)).alias("posts"), F.kll_sketch_agg_bigint(F.col("score").cast("bigint"), k).alias("_s"))
    )
    return sketches.select(
        "subreddit_id",
        "posts",
        *[
            F.kll_sketch_get_quantile_bigint("_s", F.lit(p)).cast("int").alias(name)
            for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))
        ],
    )


def stratified_post_sample(posts: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Exactly ``max(1, ceil(fraction * n))`` rows of each community, uniformly.

    Each row gets a uniform key from a hash of its row identity and the
    seed; a community's sample is its ``k`` smallest keys. To avoid sorting a
    large community in one task, rows are first thinned to keys below a
    per-community threshold chosen so that more than ``k`` rows survive with
    overwhelming probability; the rare community where fewer survive is taken
    whole instead, so the result is always exact. Only the survivors are
    ranked.
    """
    rows = posts.where(F.col("subreddit_id").isNotNull()).withColumn(
        "_u",
        (F.pmod(F.xxhash64("file_name", "row_index", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))),
    )
    stats = (
        rows.groupBy("subreddit_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_k", F.greatest(F.lit(1), F.ceil(F.col("_n") * fraction)).cast("bigint"))
        .withColumn(
            "_t",
            F.least(F.lit(1.0), (F.col("_k") + 8 * F.sqrt(F.col("_k")) + 16) / F.col("_n")),
        )
    )
    thinned = rows.join(stats, "subreddit_id").where(F.col("_u") <= F.col("_t"))
    short = (
        stats.join(thinned.groupBy("subreddit_id").agg(F.count(F.lit(1)).alias("_m")), "subreddit_id", "left")
        .where(F.coalesce(F.col("_m"), F.lit(0)) < F.col("_k"))
        .select("subreddit_id")
    )
    candidates = thinned.join(short, "subreddit_id", "left_anti").unionByName(
        rows.join(short, "subreddit_id", "left_semi").join(stats, "subreddit_id")
    )
    w = Window.partitionBy("subreddit_id").orderBy("_u", "file_name", "row_index")
    return (
        candidates.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= F.col("_k"))
        .select("file_name", "row_index", "subreddit_id", "kind", "author", "post_text", "score", "created_ts")
    )


# --- communities -------------------------------------------------------------------------


def community_subscriber_series(communities: DataFrame) -> DataFrame:
    """Per community and UTC stamp day: the day's last subscriber count,
    observations, low and high."""
    return (
        communities.where(F.col("id").isNotNull() & F.col("subscribers").isNotNull())
        .withColumn("day", S.timestamp_to_date("stamp"))
        .groupBy("id", "day")
        .agg(
            F.max_by("subscribers", arrival_key()).alias("subscribers"),
            F.count(F.lit(1)).alias("observations"),
            F.min("subscribers").alias("low"),
            F.max("subscribers").alias("high"),
        )
    )


def community_growth_ranking(communities: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` communities by subscriber growth between their first and
    last observation."""
    order = arrival_key()
    growth = (
        communities.where(F.col("id").isNotNull() & F.col("subscribers").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by("subscribers", order).alias("first_subscribers"),
            F.max_by("subscribers", order).alias("last_subscribers"),
        )
        .where(F.col("_n") >= 2)
        .withColumn("growth", F.col("last_subscribers") - F.col("first_subscribers"))
    )
    best = growth.orderBy(F.col("growth").desc(), F.col("id").asc()).limit(top)
    w = Window.orderBy(F.col("growth").desc(), F.col("id").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "first_subscribers", "last_subscribers", "growth"
    )


def popular_rank_history(community_rows: DataFrame) -> DataFrame:
    """Best position per community and day in the popular community feed,
    the files it appeared in and the day's number of popular files."""
    rows = (
        community_rows.where(F.col("file_name").startswith("popular_subreddits"))
        .dropDuplicates(["file_name", "_c0"])
        .withColumn("day", S.timestamp_to_date(S.stamp_from_file_name("file_name")))
    )
    files_per_day = rows.groupBy("day").agg(F.count_distinct("file_name").alias("files_that_day"))
    ranked = (
        rows.where(F.col("id").isNotNull())
        .groupBy("id", "day")
        .agg(
            (F.min(S.lenient_long("_c0")) + 1).alias("best_position"),
            F.count_distinct("file_name").alias("appearances"),
        )
    )
    # One summary row per day: bounded by the calendar, safe to broadcast.
    return ranked.join(F.broadcast(files_per_day), "day", "left").select(
        "id", "day", "best_position", "appearances", "files_that_day"
    )


def new_community_discovery(community_rows: DataFrame, community_dim: DataFrame, posts: DataFrame) -> DataFrame:
    """Communities first seen in the new-communities feed and absent from the
    dimension, with their first sighting and post count."""
    seen = (
        community_rows.where(F.col("file_name").startswith("new_subreddits") & F.col("id").isNotNull())
        .dropDuplicates(["file_name", "_c0"])
        .select("id", "subreddit_name", "file_name", S.lenient_long("_c0").alias("row_index"),
                S.stamp_from_file_name("file_name").alias("stamp"))
    )
    known = community_dim.where(F.col("id").isNotNull()).select("id").distinct()
    fresh = (
        seen.join(known, "id", "left_anti")
        .groupBy("id")
        .agg(
            F.min_by("stamp", arrival_key()).alias("first_stamp"),
            F.min_by("subreddit_name", arrival_key()).alias("name"),
            F.count(F.lit(1)).alias("sightings"),
        )
    )
    post_counts = (
        posts.where(F.col("subreddit_id").isNotNull())
        .groupBy("subreddit_id")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return fresh.join(post_counts, F.concat(F.lit("t5_"), fresh.id) == post_counts.subreddit_id, "left").select(
        "id", "name", "first_stamp", "sightings", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")
    )


def community_type_mix(community_dim: DataFrame) -> DataFrame:
    """Communities, subscribers and never-updated communities per type.

    An id with several rows counts once, with its latest updated row (NULL
    oldest), then the larger subscriber count."""
    cols = community_dim.columns
    pick = F.struct(F.col("updated_date"), F.col("subscribers"), *[F.col(c) for c in cols])
    chosen = (
        community_dim.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), pick).alias("r"))
        .select("r.*")
    )
    return chosen.groupBy("subreddit_type").agg(
        F.count(F.lit(1)).alias("communities"),
        _sum0("subscribers").alias("subscribers"),
        _count_if(F.col("updated_date").isNull()).alias("never_updated"),
    )


# --- users -------------------------------------------------------------------------------


def feed_overlap_users(user_rows: DataFrame) -> DataFrame:
    """Users seen in both the popular and the new user feed on one UTC day."""
    rows = (
        user_rows.where(F.col("id").isNotNull())
        .dropDuplicates(["file_name", "_c0"])
        .withColumn("day", S.timestamp_to_date(S.stamp_from_file_name("file_name")))
        .withColumn(
            "feed",
            F.when(F.col("file_name").startswith("popular_redditors"), "popular").when(
                F.col("file_name").startswith("new_redditors"), "new"
            ),
        )
    )
    return (
        rows.groupBy("day", "id")
        .agg(_count_if(F.col("feed") == "popular").alias("popular_rows"), _count_if(F.col("feed") == "new").alias("new_rows"))
        .where((F.col("popular_rows") > 0) & (F.col("new_rows") > 0))
    )


def user_identity_conflicts(users: DataFrame) -> DataFrame:
    """Ids landed under several names and names landed under several ids."""
    pairs = users.where(F.col("id").isNotNull() & F.col("user_name").isNotNull()).select("id", "user_name").distinct()
    by_id = (
        pairs.groupBy("id")
        .agg(F.array_sort(F.collect_list("user_name")).alias("variants"))
        .where(F.size("variants") >= 2)
        .select(F.lit("id_names").alias("kind"), F.col("id").alias("value"), "variants")
    )
    by_name = (
        pairs.groupBy("user_name")
        .agg(F.array_sort(F.collect_list("id")).alias("variants"))
        .where(F.size("variants") >= 2)
        .select(F.lit("name_ids").alias("kind"), F.col("user_name").alias("value"), "variants")
    )
    return by_id.unionByName(by_name)


def orphan_post_communities(posts: DataFrame, community_dim: DataFrame, community_rows: DataFrame) -> DataFrame:
    """Community ids that posts name but neither the dimension nor any
    community increment knows. Posts are aggregated per id before the
    anti join."""
    known = (
        community_dim.where(F.col("id_name").isNotNull())
        .select(F.col("id_name").alias("subreddit_id"))
        .unionByName(community_rows.where(F.col("name").isNotNull()).select(F.col("name").alias("subreddit_id")))
        .distinct()
    )
    per_id = (
        posts.where(F.col("subreddit_id").isNotNull())
        .groupBy("subreddit_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.min("stamp").alias("first_stamp"),
            F.max("stamp").alias("last_stamp"),
            F.array_sort(F.collect_set("subreddit")).alias("names"),
        )
    )
    return per_id.join(known, "subreddit_id", "left_anti")


def orphan_post_authors(posts: DataFrame, user_dim: DataFrame, user_rows: DataFrame) -> DataFrame:
    """Real post authors matching no user dimension name and no landed user
    name (without its two-character prefix)."""
    known = (
        user_dim.where(F.col("user_name").isNotNull())
        .select(F.col("user_name").alias("author"))
        .unionByName(
            user_rows.where(F.col("user_name").isNotNull()).select(S.strip_name_prefix("user_name").alias("author"))
        )
        .distinct()
    )
    per_author = (
        posts.where(real_author().isNotNull())
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("subreddit_id").alias("communities"))
    )
    return per_author.join(known, "author", "left_anti")


def post_fact_star_view(post_fact: DataFrame, community_dim: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Each fact row with its community and author dimension attributes.

    The implied keys are ``subreddit_id = community_dim.id_name`` and
    ``author = user_dim.user_name``. A key with several dimension rows uses
    the latest updated one (NULL oldest), then the smallest community name
    and type, or the earliest user creation day. Each dimension is reduced to
    one row per key before the join, so the join never multiplies facts,
    and is broadcast when its measured size allows (see
    :func:`feedhouse.operators.joins.join_small`); otherwise adaptive
    execution splits a hot author's partition.
    """
    cw = Window.partitionBy("id_name").orderBy(
        F.col("updated_date").desc_nulls_last(),
        F.col("subreddit_name").asc_nulls_last(),
        F.col("subreddit_type").asc_nulls_last(),
    )
    communities = (
        community_dim.where(F.col("id_name").isNotNull())
        .withColumn("_r", F.row_number().over(cw))
        .where(F.col("_r") == 1)
        .select(
            F.col("id_name").alias("_cid"),
            F.col("subreddit_name").alias("community_name"),
            F.col("subreddit_type").alias("community_type"),
        )
    )
    uw = Window.partitionBy("user_name").orderBy(
        F.col("updated_date").desc_nulls_last(), F.col("created_date").asc_nulls_last()
    )
    users = (
        user_dim.where(F.col("user_name").isNotNull() & (F.col("user_name") != DELETED))
        .withColumn("_r", F.row_number().over(uw))
        .where(F.col("_r") == 1)
        .select(F.col("user_name").alias("_uname"), F.col("created_date").alias("author_created"))
    )
    with_community = join_small(post_fact, communities, post_fact.subreddit_id == communities._cid)
    return (
        join_small(with_community, users, with_community.author == users._uname)
        .select(
            "seq_id",
            "subreddit_id",
            "community_name",
            "community_type",
            "author",
            "author_created",
            "created_date",
            "score",
        )
    )


def fact_author_coverage(post_fact: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Per fact creation day: rows, rows with a real author, and how many of
    those authors resolve to a user by ``user_name`` (the default author
    naming) and by the ``t5_`` fullname ``id_name`` (the legacy naming).

    The fact is first reduced to one row per (day, author), so the joins to
    the two name lists carry counts, and each name list is broadcast only
    when its measured size allows.
    """
    per_author = post_fact.groupBy("created_date", "author").agg(F.count(F.lit(1)).alias("n"))
    by_name = user_dim.where(F.col("user_name").isNotNull()).select(
        F.col("user_name").alias("_name")
    ).distinct().withColumn("_by_name", F.lit(True))
    by_fullname = user_dim.where(F.col("id_name").isNotNull()).select(
        F.col("id_name").alias("_fullname")
    ).distinct().withColumn("_by_fullname", F.lit(True))
    marked = join_small(per_author, by_name, per_author.author == by_name._name)
    marked = join_small(marked, by_fullname, marked.author == by_fullname._fullname)
    authored = real_author().isNotNull()
    return marked.groupBy("created_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(authored, F.col("n"))), F.lit(0)).cast("bigint").alias("authored"),
        F.coalesce(F.sum(F.when(authored & F.col("_by_name"), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "matched_user_name"
        ),
        F.coalesce(F.sum(F.when(authored & F.col("_by_fullname"), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "matched_fullname"
        ),
    )
