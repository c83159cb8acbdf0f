"""Exact top-k inner-product search by pivot-table elimination.

Vectors are rounded down to integers. Squared distance and inner product are
two sides of one sum, so a lower bound on the distance between a query and a
candidate is an upper bound on their score. The triangle inequality gives one
for every pivot: the difference of the two vectors' distances to it. Candidates
are evaluated in the order of their best bound until the next bound is below
the k-th best score so far.

Queries and candidates are packed into blocks, and every block of one meets
every block of the other in a task of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedhouse.llm.batches import map_batches

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
PIVOTS = 24
STEP = 256


def _vectors(rows: pa.Array) -> np.ndarray:
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(rows), -1).astype(np.float64)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int):
    """The ``k`` best candidates of a block for each query: rows (query place,
    candidate place, score), ties to the smaller id."""
    # exact in double precision as long as the sums stay below 2**53
    def distances(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T, 0))

    to_queries, to_block = distances(queries), distances(block)
    norms = (queries**2).sum(1)[:, None] + (block**2).sum(1)
    nearest = np.zeros((len(queries), len(block)))
    for p in range(len(pivots)):
        np.maximum(nearest, np.abs(to_queries[:, p, None] - to_block[:, p]), out=nearest)
    bounds = (norms - nearest**2) / 2
    bounds += 1e-9 * norms + 1  # for rounding
    bounds[query_ids[:, None] == ids] = -np.inf
    out = []
    for q, bound in enumerate(bounds):
        left = int((bound > -np.inf).sum())
        order = np.argsort(-bound, kind="stable")[:left]
        places, scores, at = np.empty(0, np.int64), np.empty(0), 0
        while at < left and (len(scores) < k or bound[order[at]] >= scores[-1]):
            more = order[at : at + STEP]
            at += len(more)
            places = np.concatenate([places, more])
            scores = np.concatenate([scores, block[more] @ queries[q]])
            best = np.lexsort((ids[places], -scores))[:k]
            places, scores = places[best], scores[best]
        out += [(q, p, s) for p, s in zip(places.tolist(), scores.tolist())]
    return out


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """For each row of ``queries`` its ``k`` best rows of ``vectors`` other than
    itself: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of the vectors' components times ``scale`` rounded down. Ties go to
    the smaller id.

    Vectors that are null, empty or hold null or non-finite components take no
    part, nor do rows with a null id; vectors are compared with those of their
    own length. Repeated queries give their results once, repeated candidates
    count each. Scores are exact while sums of squares stay below 2**53.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.transform(F.col(f"`{embedding}`"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
        whole = F.forall(F.col(f"`{embedding}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.where(F.col(f"`{vec_id}`").isNotNull() & whole & (F.size(F.col(f"`{embedding}`")) > 0))
        return rows.select(F.col(f"`{vec_id}`").cast("long").alias("id"), v.alias("v"), F.size(F.col(f"`{embedding}`")).alias("dims"))

    def blocks(rows: DataFrame, n: int, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(n)).alias(name)
        return rows.groupBy("dims", block).agg(F.collect_list(F.struct("id", "v")).alias(f"{name}_rows"))

    candidates = usable(vectors)
    asked = usable(queries).dropDuplicates(["id"])
    # A fixed number of candidates, spread by hash, serve as pivots.
    chosen = candidates.select("dims", "v").orderBy(F.xxhash64("id"), "v").limit(PIVOTS * 8).collect()
    pivots: dict[int, np.ndarray] = {d: np.array([r.v for r in chosen if r.dims == d][:PIVOTS]) for d in {r.dims for r in chosen}}
    asked_blocks, given_blocks = max(1, -(-asked.count() // QUERY_BLOCK)), max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    of_queries = blocks(asked, asked_blocks, "asked").withColumnRenamed("dims", "asked_dims")
    of_candidates = blocks(candidates, given_blocks, "given")
    pairs = of_candidates.join(of_queries, F.col("dims") == F.col("asked_dims")).select("asked_rows", "given_rows")
    pairs = pairs.repartition(asked_blocks * given_blocks)  # a task for each

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                (qi, q), (ci, c) = ((x.field("id").to_numpy(), _vectors(x.field("v"))) for x in (batch.column(i)[row].values for i in (0, 1)))
                found = best_in_block(q, qi, c, ci, pivots.get(q.shape[1], c[:1]), k)
                at, place, score = (np.array(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
                columns = [qi[at], ci[place], score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = map_batches(pairs, search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
