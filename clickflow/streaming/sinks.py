"""Sinks for micro-batches: callbacks for ``foreachBatch`` and writers for
``foreach``.

A ``foreachBatch`` callback runs on the driver and submits ordinary batch
jobs over the micro-batch, so everything here stays distributed; the only
rows that reach the driver are the 20 that ``show`` prints.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.live_table import merge_into_live
from clickflow.operators.tables import fold_changes
from clickflow.schemas import EVENT_LOG_COLUMNS, EVENT_LOG_DDL

BatchFn = Callable[[DataFrame, int], None]


def print_batch(df: DataFrame, batch_id: int, rows: int = 20) -> None:
    """Show up to ``rows`` rows of a micro-batch, as the console sink would."""
    print(f"Batch: {batch_id}")
    df.show(rows, truncate=False)


def append_parquet(path: str, partition_by: list[str] | None = None) -> BatchFn:
    """Append each batch to a Parquet folder (at least once on replay)."""

    def write(df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    return write


def next_write(spark: SparkSession, path: str, batch_col: str, batch_id: int) -> int:
    """One more than the greatest write id that ``path`` has for a batch, 0 if it has none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return 0
    log = spark.read.schema(f"{batch_col} BIGINT, write_id BIGINT").parquet(path)
    last = log.where(F.col(batch_col) == batch_id).agg(F.max(F.coalesce("write_id", F.lit(0)))).first()[0]
    return 0 if last is None else last + 1


def replay_safe_parquet(path: str, batch_col: str = "batch_id", first_batch: int = 0) -> BatchFn:
    """Write each batch under its batch id so that a replayed batch replaces its own output.

    Every write appends its rows tagged with the batch id (counted from
    ``first_batch``) and a write id, one higher than that batch's last;
    ``latest_writes`` keeps, per batch id, the rows of its last write. Nothing
    is ever deleted or rewritten, so a write that was cut short, even halfway
    through its commit, is superseded by the replay. Only the first batch of a
    run, or one that comes again, can be a replay and is looked up.
    """
    last: int | None = None

    def write(df: DataFrame, batch_id: int) -> None:
        nonlocal last
        tagged = first_batch + batch_id
        maybe_again = last is None or tagged <= last
        write_id = next_write(df.sparkSession, path, batch_col, tagged) if maybe_again else 0
        last = tagged
        (df.withColumn(batch_col, F.lit(tagged).cast("bigint")).withColumn("write_id", F.lit(write_id).cast("bigint"))
         .write.mode("append").parquet(path))

    return write


def latest_writes(df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Rows of the last write of each batch id (see ``replay_safe_parquet``).

    Rows without a write id, stored before the sink took over, count as a
    first write. The last write ids, one row per batch, go to every task: a
    shuffle by batch would gather a large batch in one.
    """
    df = df.withColumn("write_id", F.coalesce("write_id", F.lit(0)))
    last = df.groupBy(batch_col).agg(F.max("write_id").alias("write_id"))
    return df.join(F.broadcast(last), [batch_col, "write_id"], "left_semi").drop("write_id")


def insert_into_table(name: str) -> BatchFn:
    """Append each batch to a catalog table, matching columns by name."""

    def write(df: DataFrame, batch_id: int) -> None:
        order = df.sparkSession.table(name).columns
        df.select(*order).write.insertInto(name)

    return write


def jdbc_append(url: str, table: str, user: str | None = None, password: str | None = None,
                driver: str | None = None, extra: dict[str, str] | None = None) -> BatchFn:
    """Append each batch to a database table; it is created on the first write.

    Delivery is at least once: a retried batch may append its rows again. See
    ``clickflow.streaming.database`` for a writer that adds each batch once.
    """
    options = {"url": url, "dbtable": table}
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if driver is not None:
        options["driver"] = driver
    options.update(extra or {})

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.format("jdbc").options(**options).mode("append").save()

    return write


def read_jdbc(spark: SparkSession, url: str, table: str, split_on: str, low: int, high: int, tasks: int = 8,
              options: dict[str, str] | None = None) -> DataFrame:
    """A database table read by several tasks, each with a range of the integer column ``split_on``.

    ``low`` and ``high`` only set how the ranges are cut: rows outside them, and
    nulls, are read too.
    """
    bounds = {"partitionColumn": split_on, "lowerBound": low, "upperBound": high, "numPartitions": tasks}
    return spark.read.format("jdbc").options(url=url, dbtable=table, **bounds, **(options or {})).load()


def fan_out(*writers: BatchFn) -> BatchFn:
    """Write one micro-batch to several sinks, computing it once.

    The batch is cached before the first write and released after the last.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for w in writers:
                w(df, batch_id)
        finally:
            df.unpersist()

    return write


def with_report(report: Callable[[DataFrame], DataFrame], writer: BatchFn, show: bool = True) -> BatchFn:
    """Turn each batch into a small report, print it and hand it to ``writer``."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = report(df).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out = out.select("batch_id", *[c for c in out.columns if c != "batch_id"])
        out.persist()
        try:
            if show:
                print_batch(out, batch_id)
            writer(out, batch_id)
        finally:
            out.unpersist()

    return write


class JsonLinesWriter:
    """A per-row writer for ``writeStream.foreach`` that runs on the workers.

    Spark opens it once per partition and epoch, hands it each row, and closes
    it; every open writes a new file of JSON lines under ``folder``, a path or URI
    of the shared storage (local, HDFS, S3 or GCS), so a retried task adds a file
    and delivery is at least once. Cast times to numbers or text first: Python
    would take them through the worker's own time zone.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs

        if self.folder.startswith(("/", "file:")):
            store, path = fs.LocalFileSystem(), self.folder.removeprefix("file://").removeprefix("file:")
        else:
            store, path = fs.FileSystem.from_uri(self.folder)
        store.create_dir(path)
        self._file = store.open_output_stream(f"{path}/part-{epoch_id}-{partition_id}-{uuid.uuid4().hex[:8]}.jsonl")
        return True

    def process(self, row) -> None:
        self._file.write((json.dumps(row.asDict()) + "\n").encode())

    def close(self, error) -> None:
        self._file.close()


def upsert_change_log(location: str) -> BatchFn:
    """Upsert sink for cumulative counts, as a log of changes per batch.

    Each batch's changed rows are appended with their batch id, so the cost of
    a batch is the size of its changes, never of the table, and a replayed
    batch replaces itself. The action stays a plain column: as a partition
    value, an empty one would come back as null and match nothing.
    ``read_upserted`` reads the upserted table.
    """
    return replay_safe_parquet(location)


def snapshots_of(location: str) -> str:
    """Where the snapshots of an upsert log lie."""
    return f"{location.rstrip('/')}-snapshots"


def read_upserted(spark: SparkSession, location: str, version: int | None = None) -> DataFrame:
    """The activity table that an ``upsert_change_log`` sink holds, now or as it was after batch ``version``.

    Starts from the last snapshot up to there, if there is any, and folds in the
    changes of later batches only.
    """
    return fold_changes(changes_since_snapshot(spark, location, version))


def changes_since_snapshot(spark: SparkSession, location: str, version: int | None) -> DataFrame:
    """The last snapshot's rows, as changes of its last batch, and all later changes up to ``version``."""
    changes = latest_writes(spark.read.parquet(location))
    if version is not None:
        changes = changes.where(F.col("batch_id") <= version)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(snapshots_of(location))
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return changes
    snapshots = spark.read.parquet(snapshots_of(location))
    past = snapshots if version is None else snapshots.where(F.col("batch_id") <= version)
    last = past.agg(F.max("batch_id")).first()[0]
    if last is None:
        return changes
    rows = past.where(F.col("batch_id") == last).select(*changes.columns)
    return changes.where(F.col("batch_id") > last).unionByName(rows)


def snapshot_upserted(spark: SparkSession, location: str) -> int | None:
    """Fold all batches but the last, which may still run again, into a snapshot; returns the last one folded.

    The log stays as it is, so earlier versions remain readable.
    """
    last = spark.read.parquet(location).agg(F.max("batch_id")).first()[0]
    if not last:
        return None
    state = read_upserted(spark, location, last - 1).withColumn("batch_id", F.lit(last - 1).cast("bigint"))
    state.write.mode("append").parquet(snapshots_of(location))
    return last - 1


def merge_into_table(name: str) -> BatchFn:
    """Upsert sink that keeps the named activity table current after every batch.

    Each batch rewrites the partitions that it touches (see
    ``clickflow.operators.live_table``). A batch that runs again changes no key
    without nulls.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        merge_into_live(df, name)

    return write


def print_sorted(order, rows: int = 20) -> BatchFn:
    """Print each batch's rows in ``order`` (for example count, greatest first)."""

    def write(df: DataFrame, batch_id: int) -> None:
        print_batch(df.orderBy(*order), batch_id, rows)

    return write


def version_append(location: str, base_version: int) -> BatchFn:
    """Append each batch to a versioned table as version ``base_version + 1 + batch_id``.

    Earlier versions are never rewritten, and a batch that runs again after a
    restart supersedes what it had written (see ``replay_safe_parquet``).
    ``committed_at`` is the write time. Read the table with ``read_versions``.
    """
    append = replay_safe_parquet(location, "version", base_version + 1)

    def write(df: DataFrame, batch_id: int) -> None:
        append(df.withColumn("committed_at", F.current_timestamp()), batch_id)

    return write


def read_versions(spark: SparkSession, location: str) -> DataFrame:
    """The versioned event table that ``version_append`` extends."""
    table = spark.read.schema(f"{EVENT_LOG_DDL}, write_id BIGINT").parquet(location)
    return latest_writes(table, "version").select(*EVENT_LOG_COLUMNS)


def publish_to_topic(df: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write ``key`` and ``value`` columns to a Kafka topic (needs the Kafka connector)."""
    (df.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .options(**(options or {})).save())


def publish_to_files(df: DataFrame, path: str) -> None:
    """Write ``key`` and ``value`` as JSON lines to a new folder, when no broker is reachable."""
    df.select("key", "value").write.mode("errorifexists").json(path)
