"""The tutorial's queries over prepared events: filters, joins, windows and
per-batch reports.

The per-batch reports run as streams over the stored topic, with the results of
a job that ran live (see ``clickflow.streaming.backlog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.events import (
    decode_raw_time,
    exclude_user,
    filter_action,
    prepared_from_messages,
)
from clickflow.operators.joins import enrich
from clickflow.operators.ranking import sliding_order, top_k, top_k_per_group
from clickflow.operators.windows import flatten_window, window_counts
from clickflow.schemas import PREPARED_COLUMNS
from clickflow.session import new_location, use_utc
from clickflow.sources.dimension import product_dimension
from clickflow.sources.tables import read_table
from clickflow.streaming import backlog, jobs, slots
from clickflow.streaming.sinks import BatchFn, print_sorted
from clickflow.streaming.replay import (
    batch_numbers,
    duration_seconds,
    with_batches,
    with_lateness,
)

SLIDING_SIZE = "10 minutes"
SLIDING_SLIDE = "5 minutes"


def messages_of(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "messages")


def prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared_from_messages(messages_of(spark, base_dir))


def prepared_in_batches(messages: DataFrame, seconds: int) -> DataFrame:
    """Prepared events with the batch id and slot start of their message."""
    return prepared_from_messages(with_batches(messages, seconds), keep_cols=["batch_id", "slot_start"])


# ------------------------------------------------------------------ row-level


def exclude_user_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events without user 1, the time still as text."""
    return exclude_user(decode_raw_time(messages_of(spark, base_dir)), 1)


def prepare_events_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared(spark, base_dir)


def filter_action_query(spark: SparkSession, base_dir: str, action: str = "VIEW") -> DataFrame:
    return filter_action(prepared(spark, base_dir), action)


def enrich_left_query(spark: SparkSession, base_dir: str) -> DataFrame:
    products = read_table(spark, base_dir, "products")
    return enrich(prepared(spark, base_dir), products, "left").select(*PREPARED_COLUMNS, "product_name")


def enrich_inner_query(spark: SparkSession, base_dir: str) -> DataFrame:
    products = read_table(spark, base_dir, "products")
    return enrich(prepared(spark, base_dir), products, "inner").select(*PREPARED_COLUMNS, "product_name")


def enrich_partial_dimension_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left join to the built dimension of odd ids 1..99, so unmatched events show."""
    dim = product_dimension(spark, 1, 101, 2)
    return enrich(prepared(spark, base_dir), dim, "left").select(*PREPARED_COLUMNS, "product_name")


# ------------------------------------------------------------------ windows


def sliding_counts_from(prepared_events: DataFrame) -> DataFrame:
    return window_counts(
        prepared_events, ["product_id", "action"], size=SLIDING_SIZE, slide=SLIDING_SLIDE
    )


def top_sliding_windows(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k busiest product and action sliding windows over the whole topic."""
    counts = sliding_counts_from(prepared(spark, base_dir))
    return top_k(counts, sliding_order(), k).select(
        "rank", "product_id", "action", "window_start", "window_end", "count"
    )


def sliding_top_per_batch(spark: SparkSession, base_dir: str, k: int = 20,
                          trigger_seconds: int = 10) -> DataFrame:
    """Per 10-second batch, the k busiest sliding windows among those it changed."""
    report = slots.sliding_shares(SLIDING_SIZE, SLIDING_SLIDE)
    log = slot_log(spark, base_dir, report, trigger_seconds, print_sorted(sliding_order(), k))
    changes = slots.sliding_changes(log)
    ranked = top_k_per_group(
        changes, ["batch_id"], sliding_order(), k,
        salt_cols=["product_id", "action", "window_start"],
    )
    return ranked.select("batch_id", "rank", "product_id", "action", "window_start", "window_end", "count")


def watermark_counts(spark: SparkSession, base_dir: str, trigger_seconds: int = 10,
                     delay: str = "5 minutes", size: str = "10 minutes") -> DataFrame:
    """Tumbling counts per product and action; windows closed by the watermark drop late rows."""
    return backlog.tumbling_counts(backlog.archived_topic(spark, base_dir), trigger_seconds, delay, size)


def watermark_counts_from(messages: DataFrame, trigger_seconds: int = 10,
                          delay: str = "5 minutes", size: str = "10 minutes") -> DataFrame:
    """What the watermarked tumbling count leaves after the last batch.

    A prepared event is dropped when its window ends at or before the
    watermark of its batch; the rest are counted per product, action and window.
    """
    numbers = batch_numbers(messages, trigger_seconds)
    events = prepared_in_batches(messages, trigger_seconds).withColumn(
        "window", F.window("event_timestamp", size)
    )
    checked = with_lateness(events, numbers, duration_seconds(delay))
    kept = checked.where(
        F.col("event_timestamp").isNotNull()
        & (F.col("late_us").isNull() | (F.unix_micros(F.col("window.end")) > F.col("late_us")))
    )
    counted = kept.groupBy("product_id", "action", "window").agg(F.count("*").alias("count"))
    return flatten_window(counted).select("product_id", "action", "window_start", "window_end", "count")


# ------------------------------------------------------------------ per-batch reports


def slot_log(spark: SparkSession, base_dir: str, report, seconds: int, show: BatchFn | None = None) -> DataFrame:
    """The log of a stream over the topic that reports every ``seconds``, once it has caught up."""
    messages = backlog.archived_topic(spark, base_dir)
    return slots.logged_slots(messages, report, seconds, f"{seconds} seconds", show)


def batch_row_counts(spark: SparkSession, base_dir: str, trigger_seconds: int = 15) -> DataFrame:
    """Prepared rows per batch of a fixed trigger, 0 for batches whose rows were all dropped."""
    return slots.slot_row_counts(slot_log(spark, base_dir, slots.minute_shares, trigger_seconds), trigger_seconds)


def resumed_row_counts(spark: SparkSession, messages: DataFrame, stop_after: int, seconds: int = 10) -> DataFrame:
    """Prepared rows per batch of a stream that is stopped after some micro-batches and resumed."""
    location, checkpoint = new_location(spark, "slot-log"), new_location(spark, "slot-checkpoint")

    def run():
        return slots.start_slot_log(messages, slots.minute_shares, seconds, location, checkpoint, "available_now")

    jobs.stop_after(run(), stop_after)
    jobs.drain(run())
    return slots.slot_row_counts(slots.read_slot_log(spark, location), seconds)


def minute_counts_update(spark: SparkSession, base_dir: str, trigger_seconds: int = 10) -> DataFrame:
    """Per batch, each minute of the hour it touched, with the running total."""
    return slots.minute_changes(slot_log(spark, base_dir, slots.minute_shares, trigger_seconds))


def first_seen_actions(spark: SparkSession, base_dir: str, trigger_seconds: int = 10) -> DataFrame:
    """One prepared event per distinct action, from the first batch that shows it."""
    return backlog.first_per_action(backlog.archived_topic(spark, base_dir), trigger_seconds)
