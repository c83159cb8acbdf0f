"""Run Python code over one column of a DataFrame in small Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows handed to Python code at once. Results of a few hundred long texts
# fit in memory where those of a whole Arrow batch might not.
ROWS = 512

LIBRARY = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

Columns = Sequence  # one list or Arrow array per added column


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` in workers that find this library where the driver
    did, if it lies in the same place for them; a cluster may ship it instead."""
    environment = df.sparkSession.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if LIBRARY not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, LIBRARY])
    return df.mapInArrow(run, schema)


def add_columns(
    df: DataFrame,
    source: str,
    fields: list[T.StructField],
    start: Callable[[], Callable[[pa.Array], Columns]],
) -> DataFrame:
    """``df`` with the columns ``fields`` computed from the column ``source``.

    ``start`` runs once per task and returns the function that turns an Arrow
    array of ``source`` into one sequence per field. Columns of ``df`` whose
    names equal a new one in any letter case are replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]
    read = names if source in names else [*names, source]
    added = to_arrow_schema(T.StructType(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                made = work(part.column(read.index(source)))
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(made, added, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(len(names))), *arrays], names=[*names, *(f.name for f in fields)]
                )

    return map_batches(df.select(*(f"`{c}`" for c in read)), run, T.StructType([*kept, *fields]))


def expand_rows(
    df: DataFrame,
    sources: list[str],
    fields: list[T.StructField],
    start: Callable[[], Callable[..., tuple[Sequence[int], Columns]]],
) -> DataFrame:
    """For each row of ``df`` as many rows as ``start``'s function makes of
    the columns ``sources``, which are left out; the others are repeated.

    The function takes one Arrow array per source and returns the number of
    rows made of each and one Arrow array per field of ``fields``.
    """
    kept = [f for f in df.schema.fields if f.name not in sources]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                counts, made = work(*(part.column(len(names) + i) for i in range(len(sources))))
                origin = pa.array(np.repeat(np.arange(len(counts)), counts))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i).take(origin) for i in range(len(names))), *made],
                    names=[*names, *(f.name for f in fields)],
                )

    return map_batches(df.select(*names, *sources), run, T.StructType([*kept, *fields]))
