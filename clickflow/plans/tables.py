"""Jobs that create, load, rewrite and extend stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.events import exclude_user, prepare_events, with_payload
from clickflow.operators.tables import (
    by_action,
    compact_partitioned,
    compact_versions,
    create_partitioned_table,
    insert_into,
    read_activity,
    read_by_action,
    zorder_versions,
)
from clickflow.schemas import ACTIVITY_COLUMNS, CLICK_EVENT_V2_DDL, EVENT_LOG_COLUMNS, PREPARED_COLUMNS
from clickflow.session import new_location, use_utc
from clickflow.sources.tables import read_table
from clickflow.plans.tutorial import slot_log
from clickflow.streaming import slots


def activity_partitioned_write(spark: SparkSession, base_dir: str, name: str = "activity",
                               location: str | None = None) -> DataFrame:
    """Create the activity table partitioned by action (replacing any old
    definition) at a location, load the stored rows, and read it back by name."""
    use_utc(spark)
    location = location or new_location(spark, "activity-table")
    create_partitioned_table(spark, name, location)
    insert_into(read_table(spark, base_dir, "activity_counts").select(*ACTIVITY_COLUMNS), name)
    return read_activity(spark, name)


def compact_activity_table(spark: SparkSession, location: str) -> DataFrame:
    """The activity table at ``location`` rewritten into few files per action partition.

    The compacted version goes to a new location in the shared folder; the
    old files are left for whoever owns them to remove.
    """
    compacted = new_location(spark, "activity-compacted")
    compact_partitioned(by_action(read_by_action(spark, location)), compacted)
    return read_by_action(spark, compacted)


def compact_event_log(spark: SparkSession, location: str) -> DataFrame:
    """The versioned event table at ``location`` rewritten into fewer, larger files, read back."""
    use_utc(spark)
    compacted = new_location(spark, "event-log-compacted")
    compact_versions(spark.read.parquet(location).select(*EVENT_LOG_COLUMNS), compacted)
    return spark.read.parquet(compacted).select(*EVENT_LOG_COLUMNS)


def zorder_table(spark: SparkSession, base_dir: str, location: str | None = None,
                 cols: tuple[str, ...] = ("user_id", "product_id")) -> DataFrame:
    """The versioned event table clustered on user and product at once, read back."""
    use_utc(spark)
    location = location or new_location(spark, "event-log-zorder")
    zorder_versions(read_table(spark, base_dir, "event_log").select(*EVENT_LOG_COLUMNS), location, list(cols))
    return spark.read.parquet(location).select(*EVENT_LOG_COLUMNS)


def replay_safe_write(spark: SparkSession, base_dir: str, trigger_seconds: int = 10) -> DataFrame:
    """Prepared events that a stream writes under batch ids, each batch replacing its own output."""
    return slots.prepared_by_batch(slot_log(spark, base_dir, slots.prepared_shares, trigger_seconds)).select(
        *PREPARED_COLUMNS, "batch_id"
    )


def append_event_log(spark: SparkSession, base_dir: str, location: str, trigger_seconds: int = 10) -> DataFrame:
    """The event table at ``location`` after the stream's prepared events were appended to it.

    Batch b of the trigger becomes version V + 1 + b, where V was the greatest
    version; its commit time is the append's plus b microseconds, equal within
    a version and increasing with it. Earlier files are untouched.
    """
    base = greatest_version(spark.read.parquet(location))
    events = slots.prepared_by_batch(slot_log(spark, base_dir, slots.prepared_shares, trigger_seconds))
    now = F.unix_micros(F.current_timestamp())
    rows = events.select(
        (F.lit(base + 1) + F.col("batch_id")).cast("bigint").alias("version"),
        F.timestamp_micros(now + F.col("batch_id")).alias("committed_at"), *PREPARED_COLUMNS,
    )
    rows.select(*EVENT_LOG_COLUMNS).write.mode("append").parquet(location)
    return spark.read.parquet(location).select(*EVENT_LOG_COLUMNS)


def append_newer_events(spark: SparkSession, location: str, messages: DataFrame) -> DataFrame:
    """The event table at ``location`` after events with the newer producer's two fields were appended."""
    version = greatest_version(spark.read.parquet(location)) + 1
    events = exclude_user(with_payload(messages, CLICK_EVENT_V2_DDL).select("event.*"))
    rows = prepare_events(events, keep_cols=["session_id", "app_version"]).select(
        F.lit(version).cast("bigint").alias("version"), F.current_timestamp().alias("committed_at"),
        *PREPARED_COLUMNS, "session_id", "app_version",
    )
    return append_widened(spark, location, rows).select(*EVENT_LOG_COLUMNS, "session_id", "app_version")


def append_widened(spark: SparkSession, location: str, rows: DataFrame) -> DataFrame:
    """Append rows that carry extra columns and read the table with the merged schema.

    Old files lack the new columns, which read as null.
    """
    rows.write.mode("append").parquet(location)
    return spark.read.option("mergeSchema", "true").parquet(location)


def greatest_version(log: DataFrame) -> int:
    """The greatest version in the table, -1 when it is empty (one aggregated value)."""
    return int(log.agg(F.coalesce(F.max("version"), F.lit(-1)).alias("v")).first()["v"])


# DuckDB statements of the same answers. A table partitioned by action stores
# an empty action as null.
ACTIVITY_PARTITIONED_ROWS_SQL = (
    "SELECT * REPLACE (nullif(action, '') AS action) FROM activity_counts"
)
PURCHASE_ROWS_SQL = "SELECT * FROM activity_counts WHERE action = 'purchase'"
