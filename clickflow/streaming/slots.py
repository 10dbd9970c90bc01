"""Per-slot results of a stream, whatever its micro-batches hold.

A report per trigger slot (say, every 15 seconds of broker time) must not
depend on how the stream is cut: after a restart or on a backlog, one
micro-batch holds many slots, and a slot may span two. Each micro-batch
therefore adds its share to a log, keyed by the slot and safe against replays,
and the slots are put together and numbered when the log is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.payload import event_time, minute_of_hour
from clickflow.operators.events import prepared_from_messages, with_payload
from clickflow.operators.windows import window_counts
from clickflow.session import new_location
from clickflow.streaming import jobs
from clickflow.streaming.replay import MICROS, running_counts, slot_of
from clickflow.streaming.sinks import BatchFn, fan_out, latest_writes, replay_safe_parquet

EXCLUDED_USER = 1


def start_slot_log(messages: DataFrame, report: Callable[[DataFrame], DataFrame], seconds: int,
                   location: str, checkpoint: str, trigger: str | None = None,
                   show: BatchFn | None = None) -> StreamingQuery:
    """Log ``report(messages with their slot)`` of every micro-batch, by default every ``seconds``; ``show`` prints it."""
    log = replay_safe_parquet(location, "micro_batch")
    sink = fan_out(show, log) if show else log

    def each(df: DataFrame, batch_id: int) -> None:
        sink(report(df.withColumn("slot", slot_of(F.col("timestamp"), seconds))), batch_id)

    return jobs.each_batch(messages, each, checkpoint, trigger or f"{seconds} seconds")


def logged_slots(messages: DataFrame, report: Callable[[DataFrame], DataFrame], seconds: int,
                 trigger: str | None = "available_now", show: BatchFn | None = None) -> DataFrame:
    """The log of a stream that reports per slot, once it has read its backlog."""
    spark = messages.sparkSession
    location = new_location(spark, "slot-log")
    jobs.drain(start_slot_log(messages, report, seconds, location, new_location(spark, "slot-checkpoint"), trigger, show))
    return read_slot_log(spark, location)


def read_slot_log(spark: SparkSession, location: str) -> DataFrame:
    return latest_writes(spark.read.parquet(location), "micro_batch").drop("micro_batch")


def minute_shares(messages: DataFrame) -> DataFrame:
    """``(slot, minute, rows)``: prepared events per slot and minute of the hour.

    Slots whose events are all excluded are there with 0 rows, as they count as
    batches too.
    """
    events = with_payload(messages).select(
        "slot", minute_of_hour(event_time(F.col("event.event_timestamp"))).alias("minute"),
        F.coalesce(F.col("event.user_id") != EXCLUDED_USER, F.lit(False)).alias("kept"),
    )
    return events.groupBy("slot", "minute").agg(F.count_if("kept").alias("rows"))


def prepared_shares(messages: DataFrame) -> DataFrame:
    """Prepared events with their slot, and one row without an event per slot to mark it."""
    events = prepared_from_messages(messages, keep_cols=["slot"]).withColumn("is_event", F.lit(True))
    return events.unionByName(
        messages.select("slot").distinct().withColumn("is_event", F.lit(False)), allowMissingColumns=True
    )


def sliding_shares(size: str, slide: str) -> Callable[[DataFrame], DataFrame]:
    """A report of prepared events per slot, product, action and sliding window; one empty row marks each slot."""

    def report(messages: DataFrame) -> DataFrame:
        events = prepared_from_messages(messages, keep_cols=["slot"])
        counts = window_counts(events, ["slot", "product_id", "action"], size=size, slide=slide)
        return counts.unionByName(messages.select("slot").distinct(), allowMissingColumns=True)

    return report


def numbered(log: DataFrame) -> DataFrame:
    """``(slot, batch_id)``: the slots of a log, numbered from 0 in time order."""
    slots = log.select("slot").distinct()  # one row per slot of the covered time
    return slots.withColumn("batch_id", (F.row_number().over(Window.orderBy("slot")) - 1).cast("bigint"))


def slot_row_counts(log: DataFrame, seconds: int) -> DataFrame:
    """``(batch_id, slot_start, rows)`` from a log of ``minute_shares``."""
    rows = log.groupBy("slot").agg(F.sum("rows").alias("rows"))
    return rows.join(numbered(log), "slot").select(
        "batch_id", F.timestamp_micros(F.col("slot") * F.lit(seconds * MICROS)).alias("slot_start"), "rows"
    )


def minute_changes(log: DataFrame) -> DataFrame:
    """``(batch_id, minute, count)`` from a log of ``minute_shares``: each change of a minute's running count."""
    new = log.groupBy("slot", "minute").agg(F.sum("rows").alias("new")).where("new > 0")
    return running_counts(new.join(numbered(log), "slot"), ["minute"]).select("batch_id", "minute", "count")


def sliding_changes(log: DataFrame) -> DataFrame:
    """Each change of a sliding window's running count, from a log of ``sliding_shares``."""
    keys = ["product_id", "action", "window_start", "window_end"]
    new = log.where(F.col("count").isNotNull()).groupBy("slot", *keys).agg(F.sum("count").alias("new"))
    return running_counts(new.join(numbered(log), "slot"), keys).select("batch_id", *keys, "count")


def prepared_by_batch(log: DataFrame) -> DataFrame:
    """Prepared events with their ``batch_id`` from a log of ``prepared_shares``."""
    return log.where("is_event").join(numbered(log), "slot").drop("slot", "is_event")
