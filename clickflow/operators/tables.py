"""Operations on stored tables: the partitioned activity table and the
versioned event table.

Tables are plain Parquet. A versioned table carries a ``version`` column (one
value per appended batch) so that time travel, history and compaction are
ordinary queries whose filters reach the Parquet scan.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.schemas import ACTIVITY_COLUMNS, ACTIVITY_DDL, ACTIVITY_KEY, EVENT_LOG_COLUMNS

TARGET_FILE_BYTES = 128 * 1024 * 1024
# A rewritten file is sorted in one task, whose memory follows its rows: compressed bytes say little about them.
ROWS_PER_FILE = 3_000_000

# The partition that holds rows with an empty action.
EMPTY_ACTION = "__empty__"


# ---------------------------------------------------------------- activity table


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    location: str,
    ddl: str = ACTIVITY_DDL,
    partition_col: str = "action",
) -> None:
    """Create ``name`` empty at ``location``, in place of any table of that name.

    No data is deleted: an external table loses its definition only, and a
    managed one is kept under a new name, ``name`` with ``_before_`` and a number.
    """
    if spark.catalog.tableExists(name) and (spark.catalog.getTable(name).tableType or "").upper() == "MANAGED":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{uuid.uuid4().hex[:12]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING PARQUET "
        f"PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )


def insert_into(df: DataFrame, name: str) -> None:
    """Append ``df`` to the named table, matching its columns by name."""
    spark = df.sparkSession
    order = spark.table(name).columns
    df.select(*order).write.insertInto(name)


def read_activity(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(*ACTIVITY_COLUMNS)


def read_action_slice(spark: SparkSession, location: str, action: str = "purchase") -> DataFrame:
    """One action's partition of an activity table stored partitioned by action."""
    table = spark.read.schema(ACTIVITY_DDL).parquet(location)
    return table.where(F.col("action") == F.lit(action)).select(*ACTIVITY_COLUMNS)


def exclude_user_rows(activity: DataFrame, user_id: int = 1) -> DataFrame:
    """Activity rows of every user but one; rows with a null user are dropped."""
    return activity.where(F.col("user_id") != F.lit(user_id))


def lookup(activity: DataFrame, user_id: int, product_id: int, action: str) -> DataFrame:
    """All windows of one user, product and action, busiest first."""
    hit = activity.where(
        (F.col("user_id") == F.lit(user_id))
        & (F.col("product_id") == F.lit(product_id))
        & (F.col("action") == F.lit(action))
    )
    return hit.orderBy(F.col("count").desc())


def key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Plain equality on every key part, so a null part never matches."""
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def merge_counts(target: DataFrame, incoming: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Upsert window counts: the table after merging ``incoming`` into ``target``.

    Target rows whose key equals an incoming row's (every part non-null) take
    the incoming ``count`` and keep their other columns; incoming rows that
    match nothing are inserted whole; nothing is deleted. ``incoming`` holds
    at most one row per key, as an aggregate does. Replaying the same
    ``incoming`` changes nothing except re-inserting rows with a null key part.
    """
    keys = keys or ACTIVITY_KEY
    old = target.withColumn("__stored", F.lit(True))
    new = incoming.select(*ACTIVITY_COLUMNS)
    merged = old.join(new, key_match(old, new, keys), "full_outer")
    return merged.select(*[
        F.coalesce(new[c], old[c]).alias(c) if c == "count"
        else F.when(old["__stored"], old[c]).otherwise(new[c]).alias(c)
        for c in ACTIVITY_COLUMNS
    ])


def by_action(activity: DataFrame) -> DataFrame:
    """Rows to be stored partitioned by action, the empty action under a name of its own.

    As a partition value, an empty text would come back as null.
    """
    return activity.withColumn("action", F.when(F.col("action") == "", EMPTY_ACTION).otherwise(F.col("action")))


def read_by_action(spark: SparkSession, location: str) -> DataFrame:
    """The activity table that was stored ``by_action``."""
    stored = spark.read.schema(ACTIVITY_DDL).parquet(location).select(*ACTIVITY_COLUMNS)
    return stored.withColumn("action", F.when(F.col("action") == EMPTY_ACTION, "").otherwise(F.col("action")))


def undercounted(live: DataFrame, full: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of ``full`` that count more than ``live`` does, with its ``live_count``, 0 for missing keys.

    Keys with a null part, which no merge can match, are left out.
    """
    keys = keys or ACTIVITY_KEY
    stored = live.select(*keys, F.col("count").alias("live_count"))
    both = full.dropna(subset=keys).join(stored, keys, "left").fillna(0, ["live_count"])
    return both.where(F.col("count") > F.col("live_count")).select(*ACTIVITY_COLUMNS, "live_count")


def fold_changes(changes: DataFrame, keys: list[str] | None = None,
                 order_col: str = "batch_id") -> DataFrame:
    """The upserted table implied by a log of per-batch changed counts.

    A key with every part non-null keeps its latest row (updates replace the
    count); a key with a null part never matches on upsert, so each of its
    change rows stays a row of its own. One shuffle on the key serves both.
    """
    keys = keys or ACTIVITY_KEY
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    latest = F.max(order_col).over(Window.partitionBy(*keys))
    kept = changes.withColumn("__latest", latest).where(~complete | (F.col(order_col) == F.col("__latest")))
    return kept.select(*ACTIVITY_COLUMNS)


def file_count(df: DataFrame) -> int:
    return len(df.inputFiles())


def compacted_file_count(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES, rows: int = ROWS_PER_FILE) -> int:
    """Files to write so that each holds about ``target_bytes``, or ``rows`` if that is less."""
    from clickflow.operators.joins import estimated_bytes

    size = estimated_bytes(df) or target_bytes
    return max(1, math.ceil(size / target_bytes), math.ceil(df.count() / rows))


def compact_partitioned(df: DataFrame, location: str, partition_col: str = "action") -> None:
    """Write ``df`` to a new ``location`` as few, large files per partition.

    The rebalance hint groups rows by the partition column and lets adaptive
    execution size the write tasks (``spark.sql.adaptive.advisoryPartitionSizeInBytes``):
    small partitions share a task and a dominant action (most rows are views)
    is split over many tasks instead of written by one.
    """
    (df.hint("rebalance", partition_col).write.mode("errorifexists")
     .partitionBy(partition_col).parquet(location))


# ---------------------------------------------------------------- versioned table


def read_as_of(log: DataFrame, version: int) -> DataFrame:
    """The table as it was at ``version``: rows appended by later versions are absent."""
    return log.where(F.col("version") <= F.lit(version))


def count_as_of(log: DataFrame, version: int) -> DataFrame:
    return read_as_of(log, version).agg(F.count("*").alias("count"))


def history(log: DataFrame) -> DataFrame:
    """One row per version that has rows: its commit time and rows added, newest first."""
    return (
        log.groupBy("version")
        .agg(F.min("committed_at").alias("committed_at"), F.count("*").alias("rows"))
        .orderBy(F.col("version").desc())
    )


def version_files(log: DataFrame) -> DataFrame:
    """One row per version: the files that hold its rows, their size and when they were written.

    ``log`` is read straight from its files. A file that several versions share, as
    after compaction, counts for each; ``shared_files`` tells how many there are.
    """
    meta = {"path": "file_path", "size": "file_size", "written": "file_modification_time"}
    files = log.groupBy("version", *[F.col(f"_metadata.{c}").alias(name) for name, c in meta.items()]).agg(
        F.count("*").alias("rows")
    )
    sharing = files.groupBy("path").agg((F.count("*") > 1).alias("is_shared"))
    return files.join(sharing, "path").groupBy("version").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.count_if("is_shared").alias("shared_files"),
        F.sum("size").alias("bytes"), F.min("written").alias("first_written"), F.max("written").alias("last_written"),
    )


def compact_versions(log: DataFrame, location: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the versioned table into fewer, larger files.

    Rows are range-partitioned and sorted on ``version``, so every file covers
    a contiguous run of versions and its min/max statistics let an as-of read
    skip the files of later versions. Event time breaks ties in the range key,
    so one very large version is split over several files.
    """
    n = compacted_file_count(log, target_bytes)
    (log.repartitionByRange(n, "version", "event_timestamp").sortWithinPartitions("version")
     .write.mode("errorifexists").parquet(location))


def z_values(cols: list[str], bits: int = 32) -> list[Column]:
    """The Z-order key of integer columns: their low ``bits`` bits interleaved, the highest first.

    The key is cut into as many BIGINTs as it needs, to be compared in turn.
    Nulls count as 0.
    """
    values = [F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")) for c in cols]
    per_word = 63 // len(cols)
    words = []
    for top in range(bits, 0, -per_word):
        word = F.lit(0).cast("bigint")
        for i in range(top - 1, max(top - per_word, 0) - 1, -1):
            for value in values:
                word = F.shiftleft(word, 1).bitwiseOR(F.shiftright(value, i).bitwiseAND(F.lit(1)))
        words.append(word)
    return words


def zorder_versions(log: DataFrame, location: str, cols: list[str],
                    target_bytes: int = TARGET_FILE_BYTES, min_files: int = 1) -> None:
    """Rewrite the table clustered on ``cols`` at once (Z-order).

    Rows are range-partitioned on the interleaved key and sorted within each
    file, so rows close in all the columns share files and a point lookup on
    any of them reads few files.
    """
    n = max(min_files, compacted_file_count(log, target_bytes))
    words = {f"__z{i}": word for i, word in enumerate(z_values(cols))}
    # The row's event time breaks ties, so one hot (user, product) pair can
    # still be split over several files.
    (log.withColumns(words).repartitionByRange(n, *words, "event_timestamp").sortWithinPartitions(*words)
     .drop(*words).write.mode("errorifexists").parquet(location))


def replayed_versions(log: DataFrame, compare: list[str] | None = None) -> DataFrame:
    """Versions whose rows repeat the previous version's rows as a multiset.

    Each version becomes a set of (row, multiplicity) pairs; version v is a
    replay when every pair of v has an equal pair in v-1 and both versions have
    the same number of pairs. Rows compare null-safely on ``compare``.
    """
    compare = compare or [c for c in EVENT_LOG_COLUMNS if c not in ("version", "committed_at")]
    pairs = log.groupBy("version", *compare).agg(F.count("*").alias("mult"))
    sizes = pairs.groupBy("version").agg(F.count("*").alias("pairs"), F.sum("mult").alias("rows"))
    prev = pairs.select(
        (F.col("version") + 1).alias("p_version"),
        *[F.col(c).alias(f"p_{c}") for c in compare],
        F.col("mult").alias("p_mult"),
    )
    cond = (pairs["version"] == prev["p_version"]) & (pairs["mult"] == prev["p_mult"])
    for c in compare:
        cond = cond & pairs[c].eqNullSafe(prev[f"p_{c}"])
    matched = pairs.join(prev, cond, "inner").groupBy("version").agg(F.count("*").alias("matched"))
    prev_sizes = sizes.select((F.col("version") + 1).alias("version"), F.col("pairs").alias("prev_pairs"))
    return (
        sizes.join(matched, "version").join(prev_sizes, "version")
        .where((F.col("matched") == F.col("pairs")) & (F.col("prev_pairs") == F.col("pairs")))
        .select("version", "rows")
    )
