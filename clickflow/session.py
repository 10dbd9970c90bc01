"""Session settings and the scratch space that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State in RocksDB. Its rows are not counted, which would cost a lookup for every row written.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# An idle trigger of a stateful stream runs no batch without data: it would move
# the watermark on, and after a stop and restart the backlog would meet a later
# watermark than in an uninterrupted run.
STATEFUL_STREAM = ROCKSDB_STATE | {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def use_utc(spark: SparkSession) -> None:
    """Event times carry no offset and mean UTC; pin the session zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming operator state off-heap in RocksDB instead of the JVM heap.

    Must be set before a stateful query first starts on a checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


@contextmanager
def settings_of(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block; the former ones return after it."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables that jobs create, stream checkpoints and cut lineage all live here,
    so they survive the loss of any executor. Only a local-mode session with no
    setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        setting = spark.conf.get("spark.checkpoint.dir", None)
        if setting:
            sc.setCheckpointDir(setting)
            base = sc.getCheckpointDir() or setting
    if not base:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running clickflow jobs"
            )
        base = tempfile.mkdtemp(prefix="clickflow-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder, one per run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path, for libraries that open files themselves."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
