"""Running sums along linked lists whose rows are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import checkpoint_root


def sums_from_start(rows: DataFrame, values: list[str]) -> DataFrame:
    """Each row's ``values`` added up from the start of its list to the row itself.

    ``rows`` has a unique ``item``, the item ``before`` it (null at the start of a
    list) and the values; no two rows share a ``before``. Rows of lists that run in
    a circle have no start and are left out.

    Every round doubles how far back each row has looked, so the number of rounds
    grows with the logarithm of the longest list, and each joins on unique keys,
    however long a list is.
    """
    checkpoint_root(rows.sparkSession)
    known = rows.select("item", "before", *values).checkpoint()
    left = known.where(F.col("before").isNotNull()).count()
    while left:
        earlier = known.select(F.col("item").alias("before"), F.col("before").alias("next"), *(F.col(v).alias(f"more_{v}") for v in values))
        moved = known.where(F.col("before").isNotNull()).join(earlier, "before")
        moved = moved.select("item", F.col("next").alias("before"), *((F.col(v) + F.col(f"more_{v}")).alias(v) for v in values))
        known = known.where(F.col("before").isNull()).unionByName(moved).checkpoint()
        # each round reaches the start of some list, until only circles are left
        left, last = known.where(F.col("before").isNotNull()).count(), left
        if left == last:
            break
    return known.where(F.col("before").isNull()).drop("before")
