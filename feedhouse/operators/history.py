"""Type-2 attribute history and point-in-time dimensions.

A history row is a version of an id's tracked attributes, valid from the
stamp of the first increment row showing it until the next version starts.
Versions are found with an ordered scan per id bucketed by stamp day (see
:mod:`feedhouse.operators.ordered`), so an id that appears in every
increment is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions import scalars as S
from feedhouse.operators.merge import latest_per_key, merge_dimension
from feedhouse.operators.ordered import next_value, previous_value, running_total
from feedhouse.operators.staging import ARRIVAL_ORDER


def attribute_history(staged: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """One row per version of each non-null id's ``tracked`` columns.

    A row opens a version when any tracked value differs from the id's
    previous row (NULL equal to NULL); a value returning to an earlier state
    opens a new one. Output: id, version, the tracked columns, valid_from,
    valid_to and is_current.
    """
    rows = (
        staged.where(F.col("id").isNotNull())
        .withColumn("_state", F.struct(*[F.col(c) for c in tracked]))
        .withColumn("_day", F.floor(F.unix_seconds("stamp") / S.SECONDS_PER_DAY))
    )
    prev = previous_value(rows, ["id"], ARRIVAL_ORDER, "_day", "_state", "_prev_state")
    flagged = prev.withColumn(
        "_opens", F.when(F.col("_prev_state").isNull() | ~F.col("_state").eqNullSafe(F.col("_prev_state")), 1).otherwise(0)
    )
    numbered = running_total(flagged, ["id"], ARRIVAL_ORDER, "_day", "_opens", "version")
    versions = numbered.where(F.col("_opens") == 1).select("id", "version", *tracked, F.col("stamp").alias("valid_from"), "_day")
    closed = next_value(versions, ["id"], ["version"], "_day", "valid_from", "valid_to")
    return closed.select(
        "id",
        F.col("version").cast("int"),
        *tracked,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dimension_as_of(
    current: DataFrame, staged: DataFrame, at: datetime, columns: Sequence[str]
) -> DataFrame:
    """The dimension after merging the increments stamped at or before ``at``.

    Matched ids are stamped with ``at``'s UTC day; the load log is not
    consulted, so this reconstructs the state from the starting dimension
    and the landed history alone.
    """
    at_utc = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    as_of: date = at_utc.astimezone(timezone.utc).date()
    landed = staged.where(F.col("stamp") <= F.lit(at_utc))
    latest = latest_per_key(landed, [c for c in columns if c != "updated_date"])
    return merge_dimension(current, latest, as_of, columns)
