"""Session helpers: the shared work folder and session settings.

Intermediate results that must survive the loss of an executor are written
under the folder the cluster names in ``spark.checkpoint.dir``. The setting
is read from the session; only a local session without it (as in tests)
gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises on a cluster without ``spark.checkpoint.dir``; a local session
    without it gets a fresh private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="feedhouse-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedhouse/{name}-{uuid.uuid4().hex[:12]}"


def run_database(name: str) -> str:
    """A catalog database name unique to one run."""
    return f"fh_{name}_{uuid.uuid4().hex[:8]}"


# Settings for large runs: adaptive execution re-plans joins and partition
# counts from measured sizes and splits skewed join partitions; the RocksDB
# state store keeps large streaming state off the JVM heap.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_scale_settings(spark: SparkSession, settings: dict[str, str] | None = None) -> dict[str, str]:
    """Set :data:`SCALE_SETTINGS` (or ``settings``) on the session, as an
    opt-in for large runs; returns the previous values so they can be put
    back."""
    previous = {}
    for key, value in (settings or SCALE_SETTINGS).items():
        previous[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    return previous


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set ``values`` on the session for a while."""
    previous = apply_scale_settings(spark, values)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
