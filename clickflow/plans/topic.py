"""Queries over the raw topic: decoding, validation, redelivery, late data,
publishing and window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.encode import event_json, random_key
from clickflow.operators.deliveries import duplicate_deliveries
from clickflow.operators.events import EVENT_FIELDS, check_messages, decode_messages, split_checked
from clickflow.operators.joins import unmatched_products
from clickflow.operators.sessions import user_sessions
from clickflow.operators.windows import product_window_funnel, timed_distinct_events, window_value_stats
from clickflow.plans.activity import JOB_DELAY, JOB_TRIGGER_SECONDS, admitted_events
from clickflow.session import new_location, use_utc
from clickflow.sources.tables import read_table, stored
from clickflow.streaming import backlog
from clickflow.streaming.replay import (
    batch_numbers,
    duration_seconds,
    with_batches,
    with_lateness,
)


def messages_of(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "messages")


def decode_messages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_messages(messages_of(spark, base_dir))


def quarantine_bad_messages(spark: SparkSession, base_dir: str, clean_events: str | None = None) -> DataFrame:
    """The quarantine table: messages that cannot become a complete click event, with the reason.

    The complete events go, unchanged, to a table of their own at ``clean_events``.
    """
    checked = stored(check_messages(messages_of(spark, base_dir)), "checked-messages")
    complete, rejected = split_checked(checked)
    complete.write.parquet(clean_events or new_location(spark, "clean-events"))
    return stored(rejected, "quarantine")


def duplicate_deliveries_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_deliveries(messages_of(spark, base_dir))


def unmatched_products_query(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = decode_messages(messages_of(spark, base_dir))
    return unmatched_products(decoded, read_table(spark, base_dir, "products"))


def publish_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events with a time, published to files as strict JSON messages under fresh random keys."""
    return stored(publishable(decode_messages(messages_of(spark, base_dir))), "published")


def publishable(decoded: DataFrame) -> DataFrame:
    """``(source_partition, source_offset, key, value)`` for events with a time."""
    return decoded.where(F.col("event_timestamp").isNotNull()).select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        random_key().alias("key"),
        event_json().alias("value"),
    )


def product_window_funnel_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_window_funnel(decode_messages(messages_of(spark, base_dir)))


def window_value_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_value_stats(decode_messages(messages_of(spark, base_dir)))


def late_drop_counts(spark: SparkSession, base_dir: str,
                     trigger_seconds: int = JOB_TRIGGER_SECONDS, delay: str = JOB_DELAY) -> DataFrame:
    """Per batch of the live job: messages read and events the watermark dropped."""
    return backlog.late_drops(backlog.archived_topic(spark, base_dir), trigger_seconds, delay)


def late_drop_counts_from(messages: DataFrame, trigger_seconds: int = JOB_TRIGGER_SECONDS,
                          delay: str = JOB_DELAY) -> DataFrame:
    decoded = decode_messages(messages, keep=["timestamp"])
    numbers = batch_numbers(decoded, trigger_seconds)
    checked = with_lateness(with_batches(decoded, trigger_seconds, numbers=numbers), numbers,
                            duration_seconds(delay))
    return checked.groupBy("batch_id", "slot_start").agg(
        F.count("*").alias("messages"), F.count_if("late").alias("dropped")
    ).select("batch_id", "slot_start", "messages", "dropped")


def dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events the live job's watermarked dedup lets through."""
    return backlog.distinct_admitted(backlog.archived_topic(spark, base_dir), JOB_TRIGGER_SECONDS, JOB_DELAY)


def view_to_purchase(spark: SparkSession, base_dir: str, within: str = "10 minutes") -> DataFrame:
    """Each purchase paired with the same user's views of the product shortly before it."""
    messages = backlog.archived_topic(spark, base_dir)
    return backlog.view_purchases(messages, within, JOB_TRIGGER_SECONDS, JOB_DELAY)


def abandoned_carts(spark: SparkSession, base_dir: str, within: str = "30 minutes") -> DataFrame:
    """Products that a user put in the cart and did not buy in time."""
    return backlog.abandoned_carts(backlog.archived_topic(spark, base_dir), within, JOB_TRIGGER_SECONDS, JOB_DELAY)


def republish_clean_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean topic: complete click events, on time, each once, as strict JSON."""
    return backlog.republished(backlog.archived_topic(spark, base_dir), JOB_TRIGGER_SECONDS, JOB_DELAY)


def user_sessions_query(spark: SparkSession, base_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's visits, with length, products seen and purchases."""
    return user_sessions(timed_distinct_events(decode_messages(messages_of(spark, base_dir))), gap)


def view_to_purchase_from(messages: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Pairs among the distinct events the live job admits."""
    admitted = admitted_events(messages).select(*EVENT_FIELDS).dropDuplicates(EVENT_FIELDS)
    return view_purchase_pairs(admitted, duration_seconds(within))


def view_purchase_pairs(events: DataFrame, within_seconds: int) -> DataFrame:
    """Pairs with ``view_time <= purchase_time <= view_time + within``.

    The equi-key adds a time bucket of width ``within``: a purchase's views lie
    in its own bucket or the one before, so each view is offered to two buckets
    and a prolific user and product pair never forms one giant join group.
    """
    width = within_seconds * 1_000_000
    keyed = events.where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    bucket = F.floor(F.unix_micros("event_timestamp") / F.lit(width)).cast("bigint")
    views = keyed.where(F.col("action") == "view").select(
        "user_id", "product_id", F.col("event_timestamp").alias("view_time"),
        F.explode(F.array(bucket, bucket + 1)).alias("bucket"),
    )
    purchases = keyed.where(F.col("action") == "purchase").select(
        "user_id", "product_id", F.col("event_timestamp").alias("purchase_time"), bucket.alias("bucket"),
    )
    pairs = views.join(purchases, ["user_id", "product_id", "bucket"]).where(
        (F.col("view_time") <= F.col("purchase_time"))
        & (F.col("purchase_time") <= F.col("view_time") + F.expr(f"INTERVAL {within_seconds} SECONDS"))
    )
    return pairs.select("user_id", "product_id", "view_time", "purchase_time")


# DuckDB statement of the same answer, over a view named messages.
REDELIVERED_KEYS_SQL = """
SELECT CAST(key AS VARCHAR) AS key, count(*) AS copies,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM messages WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2
"""


def late_event_audit(spark: SparkSession, base_dir: str,
                     trigger_seconds: int = JOB_TRIGGER_SECONDS, delay: str = JOB_DELAY) -> DataFrame:
    """Per product and 10-minute window, the events the live job's watermark dropped.

    ``late_events`` counts the dropped messages, ``max_lateness_s`` is how
    far (in seconds) the latest of them fell behind its batch's watermark and
    ``max_delay_s`` the largest gap between broker time and event time: the
    delay that would have admitted them all.
    """
    decoded = decode_messages(messages_of(spark, base_dir), keep=["timestamp"])
    numbers = batch_numbers(decoded, trigger_seconds)
    checked = with_lateness(with_batches(decoded, trigger_seconds, numbers=numbers), numbers,
                            duration_seconds(delay))
    late = checked.where(F.col("late"))
    agg = late.groupBy("product_id", F.window("event_timestamp", "10 minutes").alias("window")).agg(
        F.count("*").alias("late_events"),
        F.max((F.col("late_us") - F.unix_micros("event_timestamp")) / F.lit(1_000_000)).alias("max_lateness_s"),
        F.max((F.unix_micros("timestamp") - F.unix_micros("event_timestamp")) / F.lit(1_000_000)).alias("max_delay_s"),
    )
    return agg.select(
        "product_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "late_events", "max_lateness_s", "max_delay_s",
    )
