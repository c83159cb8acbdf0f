"""Community similarity and the shared-author graph.

Communities are linked by the authors they share. Exact overlaps are counted
from the authors besides the few most active ones, who alone don't link anything.

For large inputs, :func:`similar_pairs_estimate` avoids exact pair counting:
it builds MinHash signatures with plain ``min`` aggregates (no per-community
lists) and proposes candidate pairs by locality-sensitive hashing on bands
of the signature.

Connected components and PageRank iterate DataFrame joins over the edge
list, cutting lineage with a reliable checkpoint between groups of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.memberships import shared_members
from feedhouse.session import checkpoint_root

DELETED = "[deleted]"

# PageRank iterations run as one job between lineage cuts.
PAGERANK_STEPS_PER_JOB = 10


def author_sets(posts: DataFrame) -> DataFrame:
    """Distinct (subreddit_id, author) pairs of real authors."""
    return (
        posts.where(F.col("subreddit_id").isNotNull() & F.col("author").isNotNull() & (F.col("author") != DELETED))
        .select("subreddit_id", "author")
        .distinct()
    )


def numbered_sets(posts: DataFrame, min_authors: int) -> tuple[DataFrame, DataFrame]:
    """Communities of ``min_authors`` or more, numbered in the order of their ids, with
    their number of authors ``n``; and who is in which of them (``member``, ``set``)."""
    checkpoint_root(posts.sparkSession)
    pairs = author_sets(posts).checkpoint()
    sizes = pairs.groupBy("subreddit_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_authors)
    # Written down, since a second run might number them differently.
    communities = sizes.orderBy("subreddit_id").withColumn("set", F.monotonically_increasing_id()).checkpoint()
    return communities, pairs.join(communities, "subreddit_id").select(F.col("author").alias("member"), "set")


def overlap_of(communities: DataFrame, memberships: DataFrame, min_shared: int) -> DataFrame:
    """Pairs ``low`` < ``high`` of :func:`numbered_sets` that share ``min_shared`` authors
    or more, with their ids, shared, union size and exact Jaccard similarity."""
    shared = shared_members(memberships, communities.count(), min_shared)
    a = communities.select(F.col("set").alias("low"), F.col("subreddit_id").alias("community_a"), F.col("n").alias("_na"))
    b = communities.select(F.col("set").alias("high"), F.col("subreddit_id").alias("community_b"), F.col("n").alias("_nb"))
    union = F.col("_na") + F.col("_nb") - F.col("shared")
    return shared.join(a, "low").join(b, "high").select(
        "low", "high", "community_a", "community_b", "shared", union.alias("union_size"), (F.col("shared") / union).alias("jaccard")
    )


def author_overlap(posts: DataFrame, min_shared: int = 3) -> DataFrame:
    """Pairs a < b of communities sharing at least ``min_shared`` authors,
    with shared, union size and exact Jaccard similarity.

    An author active in ``d`` communities is shared by about ``d * d / 2`` pairs, most
    of which share nobody else. So the most active authors make no pairs (see
    :func:`~feedhouse.operators.memberships.shared_members`).
    """
    return overlap_of(*numbered_sets(posts, min_shared), min_shared).drop("low", "high")


def shared_author_graph(posts: DataFrame, min_shared: int = 3) -> tuple[DataFrame, DataFrame]:
    """The communities of :func:`numbered_sets`, and an edge (a, b, w) between the numbers
    of any two that share ``min_shared`` authors or more, with how many they share."""
    communities, memberships = numbered_sets(posts, min_shared)
    shared = shared_members(memberships, communities.count(), min_shared)
    return communities.select("set", "subreddit_id"), shared.toDF("a", "b", "w")


def minhash_signatures(pairs: DataFrame, num_hashes: int) -> DataFrame:
    """Per community: author count and ``num_hashes`` MinHash values.

    The author is hashed once to 64 bits; hash function ``i`` is the 64-bit
    xxhash of (i, that hash), which is much cheaper than rehashing the text
    and, with 64-bit keys, just as well spread. The signature is the
    per-community minimum of each, computed as ordinary partial aggregates.
    """
    keyed = pairs.withColumn("_h", F.xxhash64("author"))
    return keyed.groupBy("subreddit_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(F.xxhash64(F.lit(i), F.col("_h"))) for i in range(num_hashes)]).alias("sig"),
    )


def similar_pairs_estimate(
    posts: DataFrame,
    min_authors: int = 5,
    threshold: float = 0.5,
    bands: int = 100,
    rows_per_band: int = 3,
) -> DataFrame:
    """Pairs of communities (each with at least ``min_authors`` authors)
    whose Jaccard similarity is at least ``threshold``.

    Candidates are pairs that share a whole band of their signatures, which
    a pair with similarity 0.6 does with probability 1 - (1 - 0.6^3)^100,
    above 1 - 1e-10. Those whose signatures agree in too few places are left
    out: with k = ``bands * rows_per_band`` = 300 hashes the standard error is
    at most 0.029, and the margin is 0.2. The others' shared authors are
    counted, so the similarity returned is exact; only a pair's being found
    is a matter of chance.
    """
    k = bands * rows_per_band
    sigs = minhash_signatures(author_sets(posts), k).where(F.col("n") >= min_authors)
    band_keys = sigs.select(
        "subreddit_id",
        F.posexplode(
            F.array(
                *[
                    F.xxhash64(*[F.col("sig")[b * rows_per_band + r] for r in range(rows_per_band)])
                    for b in range(bands)
                ]
            )
        ).alias("band", "bucket"),
    )
    left = band_keys.select(F.col("subreddit_id").alias("community_a"), "band", "bucket")
    right = band_keys.select(F.col("subreddit_id").alias("community_b"), "band", "bucket")
    candidates = (
        left.join(right, ["band", "bucket"])
        .where(F.col("community_a") < F.col("community_b"))
        .select("community_a", "community_b")
        .distinct()
    )
    sa = sigs.select(F.col("subreddit_id").alias("community_a"), F.col("sig").alias("_sa"), F.col("n").alias("_na"))
    sb = sigs.select(F.col("subreddit_id").alias("community_b"), F.col("sig").alias("_sb"), F.col("n").alias("_nb"))
    equal = F.aggregate(
        F.zip_with("_sa", "_sb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    )
    likely = (
        candidates.join(sa, "community_a")
        .join(sb, "community_b")
        .where(equal / F.lit(float(k)) >= threshold - 0.2)
        .select("community_a", "community_b", "_na", "_nb")
    )
    authors = author_sets(posts)
    return (
        likely.join(authors.withColumnRenamed("subreddit_id", "community_a"), "community_a")
        .join(authors.withColumnRenamed("subreddit_id", "community_b"), ["community_b", "author"])
        .groupBy("community_a", "community_b", "_na", "_nb")
        .agg(F.count(F.lit(1)).alias("_shared"))
        .select(
            "community_a", "community_b", (F.col("_shared") / (F.col("_na") + F.col("_nb") - F.col("_shared"))).alias("jaccard_estimate")
        )
        .where(F.col("jaccard_estimate") >= threshold)
    )


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node of an undirected edge list (columns a, b) with the
    least node id of its component; rows with a null end are ignored.

    Alternates two star contractions. The first links the larger neighbours
    of every node to its least neighbour, the second links a node's smaller
    neighbours to the least of them. Every component ends as a star around
    its least node, after a number of rounds that grows with the logarithm
    of the component, not with the length of its paths. The loop ends when a
    round leaves the edges as they were and raises if ``max_rounds`` do not
    suffice.
    """
    checkpoint_root(edges.sparkSession)
    # Often costly to find, and read twice.
    edges = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint()
    alone = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"))
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        .distinct()
        .checkpoint()
    )
    before = _edge_digest(links)
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        links = (
            both.join(least, "node")
            .where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .distinct()
        )
        least = links.groupBy("node").agg(F.min("near").alias("least"))
        links = (
            links.join(least, "node")
            .where(F.col("near") != F.col("least"))
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .unionByName(least.withColumnRenamed("least", "near"))
            .distinct()
            .checkpoint()
        )
        after = _edge_digest(links)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    labels = links.select("node", F.col("near").alias("label"))
    roots = links.select(F.col("near").alias("node")).unionByName(alone)
    return labels.unionByName(roots.select("node", F.col("node").alias("label"))).groupBy("node").agg(F.min("label").alias("label"))


def _edge_digest(links: DataFrame) -> tuple:
    """The number of edges and an order-free hash of them."""
    h = F.xxhash64("node", "near")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_rounds: int = 1000) -> DataFrame:
    """Weighted PageRank over an undirected weighted edge list (a, b, w).

    rank(i) = (1 - d) / N + d * sum_j rank(j) * w(i, j) / W(j), W(j) being
    the total weight at j. The iteration contracts by d both in L1 and in the
    greatest rank(i) / W(i), so after a step that changed the ranks by D in one of
    these, every rank is within d / (1 - d) * D of the fixed point in the same
    measure. Iterating stops once either shows that no rank is off by more than
    ``tol`` of itself.
    """
    edges = edges.checkpoint()
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    # Each node's edges are laid out in one row, by source, once. Each step's ranks come
    # out of the sum hash-partitioned the same way, so the join shuffles neither side and
    # only the contributions move; with the ranks as its hash table, it sorts neither.
    flows = (
        directed.repartition(parts, "src")
        .groupBy("src")
        .agg(
            F.collect_list(F.struct("dst", F.col("w").cast("double").alias("w"))).alias("to"),
            F.sum("w").alias("total_w"),
            F.count(F.lit(1)).alias("degree"),
        )
        .checkpoint()
    )
    nodes = flows.select(F.col("src").alias("node"), "degree", "total_w").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("subreddit_id"), F.lit(0.0).alias("rank"), "degree")
    total = nodes.agg(F.sum("total_w")).first()[0]
    # On an undirected weighted graph the random walk settles at W(i) / sum W,
    # so start from that mixture: the fixed point is close and fewer steps
    # are needed (the stopping rule does not depend on the start).
    ranks = (
        nodes.select(
            F.col("node").alias("src"),
            ((1 - damping) / n + damping * F.col("total_w") / F.lit(float(total))).alias("rank"),
        )
        .repartition(parts, "src")
        .checkpoint()
    )

    def step(r: DataFrame) -> DataFrame:
        # Every node has an edge and the edges run both ways, so every node
        # receives a contribution: no join back to the node list is needed.
        sent = flows.join(r.hint("shuffle_hash"), "src").select((F.col("rank") / F.col("total_w")).alias("share"), F.explode("to").alias("to"))
        return (
            sent.groupBy(F.col("to.dst").alias("src"))
            .agg(F.sum(F.col("share") * F.col("to.w")).alias("_in"))
            .select("src", ((1 - damping) / n + damping * F.col("_in")).alias("rank"))
        )

    # Several iterations run as one job; lineage is cut after each group.
    for _ in range(0, max_rounds, PAGERANK_STEPS_PER_JOB):
        r = ranks
        for _ in range(PAGERANK_STEPS_PER_JOB - 1):
            r = step(r)
        before_last = r.checkpoint()
        ranks = step(before_last).checkpoint()
        change = F.abs(F.col("rank") - F.col("_old"))
        moved = ranks.join(before_last.withColumnRenamed("rank", "_old"), "src").join(nodes.withColumnRenamed("node", "src"), "src")
        by_sum, by_weight = moved.agg(
            F.sum(change) / F.lit((1 - damping) / n), F.max(change / F.col("total_w")) * F.max(F.col("total_w") / F.col("rank"))
        ).first()
        if damping / (1 - damping) * min(by_sum, by_weight) <= tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} steps")
    ranks = ranks.withColumnRenamed("src", "node")
    return ranks.join(nodes, "node").select(F.col("node").alias("subreddit_id"), "rank", "degree")
