"""The output of a micro-batch job, computed over the topic's history in one
batch job.

A live stream with a processing-time trigger of N seconds takes, in each
batch, the messages that the broker appended during one N-second slot. Given
the topic's history, the same batches are the non-empty N-second slots of
broker time, and everything a batch's output depends on (its batch id, the
watermark it filters with, the running state before it) is a window over
those slots. This module computes those outputs with ordinary shuffles, which
is how a backfill or an audit of a streaming job runs over a large history:
replaying terabytes one trigger at a time would take as long as the original
traffic did.

Watermark rule, as Spark applies it: the watermark that batch n filters input
with is the greatest event time of batches 0..n-2, cut to milliseconds, minus
the delay; batches 0 and 1 drop nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.payload import floor_div

MICROS = 1_000_000


def duration_seconds(text: str) -> int:
    """Seconds in a duration such as ``'10 minutes'`` or ``'20 seconds'``."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * factor


def slot_of(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-long slot from the epoch that ``ts`` falls in."""
    return floor_div(F.unix_micros(ts), seconds * MICROS)


def batch_numbers(messages: DataFrame, seconds: int, ts_col: str = "timestamp") -> DataFrame:
    """``(slot, batch_id, slot_start)`` for each non-empty slot, numbered from 0.

    One row per slot, so its size is bounded by the time span divided by the
    slot length, not by traffic. Numbering is a window over that small table.
    """
    slots = messages.select(slot_of(F.col(ts_col), seconds).alias("slot")).distinct()
    order = Window.orderBy("slot")
    return slots.select(
        "slot",
        (F.row_number().over(order) - 1).cast("bigint").alias("batch_id"),
        F.timestamp_micros(F.col("slot") * F.lit(seconds * MICROS)).alias("slot_start"),
    )


def with_batches(messages: DataFrame, seconds: int, ts_col: str = "timestamp",
                 numbers: DataFrame | None = None) -> DataFrame:
    """Tag each message with the batch (and slot start) a live trigger gives it.

    ``numbers`` is the ``batch_numbers`` table when the caller already has it.
    """
    numbers = batch_numbers(messages, seconds, ts_col) if numbers is None else numbers
    tagged = messages.withColumn("slot", slot_of(F.col(ts_col), seconds))
    return tagged.join(numbers, "slot").drop("slot")


def watermarks(
    batches: DataFrame,
    timed: DataFrame,
    delay_seconds: int,
    time_col: str = "event_timestamp",
) -> DataFrame:
    """``(batch_id, late_us)``: the watermark each batch filters input with.

    ``batches`` lists every batch id; ``timed`` holds the rows that feed the
    watermark, tagged with their batch. ``late_us`` is null for the first two
    batches (and until some event time has been seen); a row is late when its
    time in microseconds is at or before it.
    """
    per_batch = timed.where(F.col(time_col).isNotNull()).groupBy("batch_id").agg(
        F.max(floor_div(F.unix_micros(F.col(time_col)), 1000)).alias("max_ms")
    )
    lagged = Window.orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -2)
    return (
        batches.select("batch_id").distinct()
        .join(per_batch, "batch_id", "left")
        .select(
            "batch_id",
            ((F.max("max_ms").over(lagged) - F.lit(delay_seconds * 1000)) * F.lit(1000)).alias("late_us"),
        )
    )


def is_late(time_col: str = "event_timestamp", late_col: str = "late_us") -> Column:
    """Non-null time at or before the batch's watermark."""
    return (
        F.col(time_col).isNotNull()
        & F.col(late_col).isNotNull()
        & (F.unix_micros(F.col(time_col)) <= F.col(late_col))
    )


def with_lateness(
    rows: DataFrame,
    batches: DataFrame,
    delay_seconds: int,
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Add ``late_us`` (the batch's watermark) and a ``late`` flag to batch-tagged rows."""
    marks = watermarks(batches, rows, delay_seconds, time_col)
    return rows.join(marks, "batch_id", "left").withColumn("late", is_late(time_col))


def running_counts(changes: DataFrame, keys: list[str], order_col: str = "batch_id",
                   new_col: str = "new") -> DataFrame:
    """Per key and batch, the count after that batch: a running sum of new rows.

    The window is partitioned by the whole key, so each partition holds one
    key's batches only.
    """
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("count", F.sum(new_col).over(w).cast("bigint")).drop(new_col)
