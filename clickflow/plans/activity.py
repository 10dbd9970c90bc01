"""The deployed activity job and the queries over its table.

The job counts distinct click events per user, product, action and 10-minute
window, names the product and upserts the counts into a table partitioned by
action. ``activity_batch`` is its batch form over the whole topic;
``activity_change_feed`` and ``activity_stream`` are what the live job, with
its 20-second trigger and 10-minute watermark, hands to and leaves in the
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.events import EVENT_FIELDS, decode_messages
from clickflow.operators.joins import enrich, size_checked_broadcast
from clickflow.operators.live_table import (
    create_live_table,
    last_version,
    merge_into_live,
    read_live_version,
    replace_live,
)
from clickflow.operators.ranking import busiest_per_group
from clickflow.operators.tables import (
    exclude_user_rows,
    fold_changes,
    lookup,
    merge_counts,
    undercounted,
)
from clickflow.operators.windows import activity_counts, timed_distinct_events
from clickflow.schemas import ACTIVITY_COLUMNS, ACTIVITY_KEY
from clickflow.session import new_location, use_utc
from clickflow.sources.tables import read_table, stored
from clickflow.streaming import backlog, jobs
from clickflow.streaming.replay import (
    MICROS,
    batch_numbers,
    duration_seconds,
    running_counts,
    with_batches,
    with_lateness,
)
from clickflow.streaming.sinks import merge_into_table

JOB_TRIGGER_SECONDS = 20
JOB_DELAY = "10 minutes"
JOB_WINDOW = "10 minutes"


def name_products(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product names after aggregating, so each group is enriched once."""
    return enrich(counts, products, "left")


def activity_from(messages: DataFrame, products: DataFrame, size: str = JOB_WINDOW) -> DataFrame:
    """Distinct events per user, product, action and window, however late."""
    counts = activity_counts(timed_distinct_events(decode_messages(messages)), size)
    return name_products(counts, products).select(*ACTIVITY_COLUMNS)


def admitted_events(
    messages: DataFrame,
    trigger_seconds: int = JOB_TRIGGER_SECONDS,
    delay: str = JOB_DELAY,
) -> DataFrame:
    """Decoded events the live job admits, tagged with their batch.

    Every message gets the batch its trigger slot gives it; an event with a
    time at or before that batch's watermark is late and left out.
    """
    decoded = decode_messages(messages, keep=["timestamp"])
    numbers = batch_numbers(decoded, trigger_seconds)
    tagged = with_batches(decoded, trigger_seconds, numbers=numbers)
    checked = with_lateness(tagged, numbers, duration_seconds(delay))
    return checked.where(~F.col("late")).select("batch_id", *EVENT_FIELDS)


def change_feed_from(
    messages: DataFrame,
    products: DataFrame,
    trigger_seconds: int = JOB_TRIGGER_SECONDS,
    delay: str = JOB_DELAY,
    size: str = JOB_WINDOW,
) -> DataFrame:
    """Per batch, the keys that gained a distinct admitted event, with their count so far."""
    admitted = admitted_events(messages, trigger_seconds, delay).where(
        F.col("event_timestamp").isNotNull()
    )
    first = admitted.groupBy(*EVENT_FIELDS).agg(F.min("batch_id").alias("batch_id"))
    return changed_counts(first, products, size)


def changed_counts(first: DataFrame, products: DataFrame, size: str = JOB_WINDOW) -> DataFrame:
    """The change feed of distinct events, each tagged with the first batch that held it."""
    per_batch = first.groupBy(
        "user_id", "product_id", "action",
        F.window("event_timestamp", size).start.alias("window_start"),
        "batch_id",
    ).agg(F.count("*").alias("new"))
    changes = running_counts(per_batch, ACTIVITY_KEY).withColumn(
        "window_end", F.col("window_start") + F.expr(f"INTERVAL {size}")
    )
    return name_products(changes, products).select("batch_id", *ACTIVITY_COLUMNS)


def activity_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changed window counts each batch of the live job upserts."""
    events = backlog.decoded_topic(backlog.archived_topic(spark, base_dir))
    return streamed_changes(events, job_marks(events), read_table(spark, base_dir, "products"))


def job_marks(events: DataFrame) -> DataFrame:
    """The batch and the watermark of each of the job's trigger slots."""
    return backlog.slot_marks(events, JOB_TRIGGER_SECONDS, JOB_DELAY)


def streamed_changes(events: DataFrame, marks: DataFrame, products: DataFrame) -> DataFrame:
    """The change feed of a stream of decoded events, over the trigger slots in ``marks``."""
    return named_changes(backlog.admitted_stream(events, marks, JOB_TRIGGER_SECONDS), products)


def named_changes(events: DataFrame, products: DataFrame, stop_after: int | None = None) -> DataFrame:
    """The change feed of admitted events."""
    changes = backlog.slot_changes(events, JOB_DELAY, JOB_WINDOW, stop_after)
    return name_products(changes, products).select("batch_id", *ACTIVITY_COLUMNS)


def run_activity_job(events: DataFrame, marks: DataFrame, products: DataFrame, name: str,
                     trigger: str = "available_now") -> None:
    """Run the deployed job over a stream of decoded events until it has caught up, upserting into the live table ``name``.

    Each micro-batch counts in the stream's state, prints changed rows and merges
    them into the table. A key with a null part matches nothing, so the table gets
    a row for every trigger slot that changed it; as a micro-batch of a backlog
    spans many slots, these rows come from a second stream, over such keys only.
    """
    spark = events.sparkSession
    admitted = backlog.admitted_stream(events, marks, JOB_TRIGGER_SECONDS)
    is_whole = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("action").isNotNull()
    counts = jobs.on_time_counts(admitted.where(is_whole).select(*EVENT_FIELDS), products, JOB_DELAY, JOB_WINDOW)
    checkpoint = new_location(spark, "activity-checkpoint")
    backlog.drain_whole(spark, lambda: jobs.upsert_job(counts, merge_into_table(name), checkpoint, trigger))
    merge_into_live(named_changes(admitted.where(~is_whole), products), name)


def activity_stream(spark: SparkSession, base_dir: str, name: str = "streamed_activity") -> DataFrame:
    """The activity table that the live job leaves, begun empty, after its last batch.

    Upserts replace counts, so a key with every part set ends with its
    latest count; a key with a null part never matches and keeps one row per
    batch that changed it.
    """
    events = backlog.decoded_topic(backlog.archived_topic(spark, base_dir))
    create_live_table(spark, name)
    run_activity_job(events, job_marks(events), read_table(spark, base_dir, "products"), name, f"{JOB_TRIGGER_SECONDS} seconds")
    return spark.table(name)


def activity_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the job's counts over the whole topic, with no lateness rule."""
    use_utc(spark)
    return activity_from(read_table(spark, base_dir, "messages"), read_table(spark, base_dir, "products"))


def busiest_groups_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window, the busiest user, product and action groups (ties kept), without user 1."""
    counts = exclude_user_rows(activity_batch(spark, base_dir), 1)
    return busiest_per_group(counts, "window_start", "count")


def activity_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored activity table without user 1, busiest rows first."""
    use_utc(spark)
    table = read_table(spark, base_dir, "activity_counts").select(*ACTIVITY_COLUMNS)
    return exclude_user_rows(table, 1).orderBy(F.col("count").desc())


def activity_lookup(spark: SparkSession, base_dir: str, user_id: int = 18,
                    product_id: int = 44, action: str = "view") -> DataFrame:
    """All stored windows of one user, product and action, busiest first."""
    use_utc(spark)
    table = read_table(spark, base_dir, "activity_counts").select(*ACTIVITY_COLUMNS)
    return lookup(table, user_id, product_id, action)


def upserted_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored activity table after merging the batch counts into it."""
    use_utc(spark)
    target = read_table(spark, base_dir, "activity_counts").select(*ACTIVITY_COLUMNS)
    return merge_counts(target, activity_batch(spark, base_dir))


def activity_from_latest(messages: DataFrame, products: DataFrame, started_at, name: str = "latest_activity") -> DataFrame:
    """The table the live job leaves when started at ``started_at`` from the latest offset.

    Starting from the latest offset skips the backlog: only messages the broker
    appends after the start are read, and batches are numbered from the start.
    ``messages`` is an archived topic as a stream; on a broker, pass
    ``kafka_options(..., starting_offsets="latest")``.
    """
    spark = messages.sparkSession
    events = backlog.decoded_topic(messages.where(F.col("timestamp") > F.lit(started_at)))
    create_live_table(spark, name)
    run_activity_job(events, job_marks(events), products, name)
    return spark.table(name)


def live_activity_table(spark: SparkSession, base_dir: str, name: str = "live_activity") -> DataFrame:
    """The named activity table, from its stored rows, after the job has merged every batch into it."""
    events = backlog.decoded_topic(backlog.archived_topic(spark, base_dir))
    create_live_table(spark, name, read_table(spark, base_dir, "activity_counts"))
    run_activity_job(events, job_marks(events), read_table(spark, base_dir, "products"), name)
    return spark.table(name)


def restore_activity_table(spark: SparkSession, base_dir: str, moment: str = "2025-05-12 08:45:00",
                           name: str = "restored_activity") -> DataFrame:
    """The live activity table, put back as it stood at ``moment`` (UTC) after the job had merged all its batches.

    The undone versions stay readable (``read_live_version``) and can be restored in turn.
    """
    events, products = backlog.decoded_topic(backlog.archived_topic(spark, base_dir)), read_table(spark, base_dir, "products")
    marks = job_marks(events)
    create_live_table(spark, name, read_table(spark, base_dir, "activity_counts"))
    before_job = last_version(spark, name)
    run_activity_job(events, marks, products, name)
    replace_live(activity_at(events, marks, products, read_live_version(spark, name, before_job), moment), name)
    return spark.table(name)


def activity_at(events: DataFrame, marks: DataFrame, products: DataFrame, start: DataFrame, moment: str) -> DataFrame:
    """The table that began as ``start``, after all batches of the job whose trigger slot had ended at ``moment``.

    A merge of a backlog spans many slots, so the counts are taken from the
    changes of each slot up to then; later events are not counted.
    """
    slot_end = (F.col("slot") + 1) * F.lit(JOB_TRIGGER_SECONDS * MICROS)
    ended = marks.where(slot_end <= F.unix_micros(F.lit(moment).cast("timestamp")))
    return merge_counts(start, fold_changes(streamed_changes(events, ended, products)))


def activity_job_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch of the deployed job, how many messages were counted, repeated, late or undated."""
    return backlog.message_accounts(backlog.archived_topic(spark, base_dir), JOB_TRIGGER_SECONDS, JOB_DELAY, JOB_WINDOW)


def repair_late_counts(spark: SparkSession, base_dir: str, name: str = "repaired_activity") -> DataFrame:
    """Keys that the live job undercounted as it dropped late events; the named table gets their full counts."""
    events = backlog.decoded_topic(backlog.archived_topic(spark, base_dir))
    create_live_table(spark, name)
    run_activity_job(events, job_marks(events), read_table(spark, base_dir, "products"), name)
    repairs = stored(undercounted(spark.table(name), activity_batch(spark, base_dir)), "count-repairs")
    merge_into_live(repairs, name)
    return repairs


def refresh_product_names(spark: SparkSession, base_dir: str, name: str = "refreshed_activity") -> DataFrame:
    """The stored activity table, by name, after its product names were brought up to date with the catalog.

    Upserts replace counts only, so names age. Products that left the catalog keep the name they had.
    """
    use_utc(spark)
    create_live_table(spark, name, read_table(spark, base_dir, "activity_counts"))
    rows = with_current_names(spark.table(name), read_table(spark, base_dir, "products"))
    merge_into_live(rows, name, replace=True)
    return spark.table(name)


def with_current_names(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Activity rows with the catalog's name of each product that it has, even if that is null."""
    catalog = products.select(F.col("product_id").cast("bigint").alias("current_id"), F.col("product_name").alias("current"))
    named = activity.join(size_checked_broadcast(catalog), F.col("product_id") == F.col("current_id"), "left")
    name = F.when(F.col("current_id").isNotNull(), F.col("current")).otherwise(F.col("product_name"))
    return named.withColumn("product_name", name).select(*ACTIVITY_COLUMNS)


def compare_restarted_job(messages: DataFrame, products: DataFrame, stop_after: int) -> DataFrame:
    """Per batch, what the live job changes when it runs through and when it is stopped and resumed.

    ``rows`` and ``counts`` are the changed rows and the sum of their counts,
    ``resumed_rows`` and ``resumed_counts`` those of the run that stopped after
    ``stop_after`` micro-batches, ``differing`` the rows that only one run has.
    """
    events = decode_messages(messages, keep=["timestamp"])  # not stored, which would cut the micro-batches anew
    marks = job_marks(events)
    admitted = backlog.admitted_stream(events, marks, JOB_TRIGGER_SECONDS)

    def changes(stop: int | None) -> DataFrame:
        return stored(named_changes(admitted, products, stop), "activity-changes")

    runs = changes(None).withColumn("resumed", F.lit(0)).union(changes(stop_after).withColumn("resumed", F.lit(1)))
    rows = runs.groupBy("batch_id", *ACTIVITY_COLUMNS).agg(
        F.count_if(F.col("resumed") == 0).alias("once"), F.count_if(F.col("resumed") == 1).alias("again")
    )
    per_batch = rows.groupBy("batch_id").agg(
        F.sum("once").alias("rows"), F.sum(F.col("once") * F.col("count")).alias("counts"),
        F.sum("again").alias("resumed_rows"), F.sum(F.col("again") * F.col("count")).alias("resumed_counts"),
        F.sum(F.abs(F.col("once") - F.col("again"))).alias("differing"),
    )
    slot_start = F.timestamp_micros(F.col("slot") * F.lit(JOB_TRIGGER_SECONDS * MICROS)).alias("slot_start")
    return marks.select("batch_id", slot_start).join(per_batch, "batch_id", "left").fillna(0)


# DuckDB statements of the same answers, over a view named activity_counts.
ACTIVITY_WITHOUT_USER_1_SQL = "SELECT * FROM activity_counts WHERE user_id <> 1 ORDER BY count DESC"
ACTIVITY_OF_USER_18_PRODUCT_44_VIEW_SQL = (
    "SELECT * FROM activity_counts WHERE user_id = 18 AND product_id = 44 AND action = 'view' "
    "ORDER BY count DESC"
)
ACTIVITY_WITH_CURRENT_NAMES_SQL = (
    "SELECT a.* REPLACE (CASE WHEN p.product_id IS NULL THEN a.product_name ELSE p.product_name END AS product_name) "
    "FROM activity_counts a LEFT JOIN products p ON a.product_id = p.product_id"
)
