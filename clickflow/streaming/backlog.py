"""Streams over a backlog that give what a job running live would have given.

A live job's watermark moves on with every trigger. A backlog is read in a few
large micro-batches, whose watermark moves in leaps and lets other events in. A
first stream therefore logs the greatest event time of each trigger slot; that
gives the watermark which the slot's own batch had (``slot_marks``). Later
streams leave out late events by slot, ahead of their stateful operators. These
run under Spark's watermark with the same delay, which bounds their state and,
since it lags behind the slots' own, drops nothing more. That holds while files
come in broker-time order, so larger archives are put in that order first, and a
stream that drops a row all the same fails. Results do not depend on how the
backlog is cut into files and micro-batches, nor on stops and restarts.

Parsing payloads takes longer than all that follows. Where several streams read the
same messages, one stream decodes them first and stores the events (``decoded_topic``).
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.payload import floor_div
from clickflow.operators.events import EVENT_FIELDS, decode_messages, prepared_from_messages
from clickflow.operators.joins import size_checked_broadcast
from clickflow.operators.windows import flatten_window
from clickflow.session import STATEFUL_STREAM, new_location, settings_of, use_utc
from clickflow.sources.tables import read_table_stream, stored, table_path
from clickflow.sources.topic import file_topic_stream
from clickflow.streaming import jobs
from clickflow.streaming.progress import progress_table
from clickflow.streaming.replay import MICROS, duration_seconds, is_late, slot_of, watermarks
from clickflow.streaming.sinks import BatchFn, fan_out, latest_writes, print_batch, print_sorted, replay_safe_parquet
from clickflow.streaming.slots import logged_slots, numbered

# Archived files per micro-batch: bounds what one batch holds, whatever the backlog.
FILES_PER_BATCH = 256
# Decoded events per stored file: with the above, it bounds what a micro-batch of them holds.
EVENTS_PER_FILE = 1_000_000
EVENTS_DDL = "timestamp TIMESTAMP, user_id INT, product_id INT, action STRING, event_timestamp TIMESTAMP"
# Window counts that one task puts together. Each brings the times of its events along.
WINDOWS_PER_TASK = 500_000


def archived_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored topic as a stream from its earliest message."""
    use_utc(spark)
    return file_topic_stream(spark, ordered_files(spark, table_path(base_dir, "messages")), FILES_PER_BATCH)


def decoded_topic(messages: DataFrame) -> DataFrame:
    """The events of a stream's backlog with their broker time, decoded and stored once, as a stream."""
    spark = messages.sparkSession
    path, checkpoint = new_location(spark, "decoded-topic"), new_location(spark, "decoded-topic-checkpoint")
    events = decode_messages(messages, keep=["timestamp"])
    jobs.drain(jobs.file_sink(events, path, checkpoint, "available_now", rows_per_file=EVENTS_PER_FILE))
    return read_table_stream(spark, ordered_files(spark, path, EVENTS_DDL), EVENTS_DDL, FILES_PER_BATCH)


def ordered_files(spark: SparkSession, path: str, schema: str | None = None) -> str:
    """``path``, or a copy in broker-time order if it needs several micro-batches and its files are in another order."""
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    files = len(rows.inputFiles())
    return in_time_order(rows, files) if files > FILES_PER_BATCH and not is_in_time_order(rows) else path


def is_in_time_order(messages: DataFrame) -> bool:
    """True if no file holds a message older than those of the files written before it."""
    written = F.col("_metadata.file_modification_time").alias("written")
    # One row per moment of writing, so the window's size follows the number of files.
    files = messages.select(written, "timestamp").groupBy("written").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    before = F.max("last").over(Window.orderBy("written").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("before", before).where(F.col("first") < F.col("before")).isEmpty()


def in_time_order(messages: DataFrame, files: int) -> str:
    """The path of a copy whose files follow broker time.

    A stream reads files by modification time, which writers in parallel leave
    in any order; the copy's files get times a second apart.
    """
    spark = messages.sparkSession
    path = new_location(spark, "topic-in-order")
    messages.repartitionByRange(files, "timestamp").write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith("part-")]
    parts.sort(key=lambda part: int(part.getName().split("-")[1]))
    newest = int(time.time() * 1000)
    for age, part in enumerate(reversed(parts)):
        store.setTimes(part, newest - 1000 * age, -1)
    return path


def drain_whole(spark: SparkSession, start: Callable[[], StreamingQuery], stop_after: int | None = None) -> None:
    """Run a stream until it has read its backlog; fails if Spark's watermark dropped rows that their slot admitted.

    With ``stop_after`` it is stopped after so many micro-batches and started again.
    """
    with progress_table(spark) as progress:
        runs = []
        if stop_after is not None:
            runs.append(start())
            jobs.stop_after(runs[0], stop_after)
        runs.append(jobs.drain(start()))
        dropped = sum(progress.reports(run).agg(F.sum("dropped_rows")).first()[0] or 0 for run in runs)
    if dropped:
        raise RuntimeError(f"the watermark dropped {dropped} rows that were not late: files are not in broker-time order")


def slot_times(excluded_user: int | None) -> Callable[[DataFrame], DataFrame]:
    """A report of each slot's greatest event time, without one user's events."""

    def report(events: DataFrame) -> DataFrame:
        time = F.col("event_timestamp")
        if excluded_user is not None:
            time = F.when(F.col("user_id") != excluded_user, time)
        return events.groupBy("slot").agg(F.max(time).alias("event_timestamp"))

    return report


def slot_marks(events: DataFrame, seconds: int, delay: str, excluded_user: int | None = None) -> DataFrame:
    """``(batch_id, slot, late_us)``: each slot's batch and the watermark that it filters with.

    ``events`` is a stream of decoded events with their broker time. One row per slot that has messages, so the size follows the time covered,
    not the traffic.
    """
    log = logged_slots(events, slot_times(excluded_user), seconds)
    numbers = numbered(log)
    late = watermarks(numbers, log.join(numbers, "slot"), duration_seconds(delay))
    return stored(numbers.join(late, "batch_id"), "slot-marks")


def with_marks(messages: DataFrame, marks: DataFrame, seconds: int) -> DataFrame:
    """Messages with their slot's ``batch_id`` and ``late_us``."""
    return messages.withColumn("slot", slot_of(F.col("timestamp"), seconds)).join(size_checked_broadcast(marks), "slot")


def admitted_stream(events: DataFrame, marks: DataFrame, seconds: int) -> DataFrame:
    """Decoded events that were not late in their slot's batch, with its ``batch_id``."""
    return with_marks(events, marks, seconds).where(~is_late()).select("batch_id", *EVENT_FIELDS)


def admitted_events(messages: DataFrame, seconds: int, delay: str) -> DataFrame:
    """The events of a stream of messages that were not late, decoded once."""
    events = decoded_topic(messages)
    return admitted_stream(events, slot_marks(events, seconds, delay), seconds).select(*EVENT_FIELDS)


def caught_up(plan: DataFrame, name: str, mode: str = "append", show: BatchFn | None = print_batch,
              stop_after: int | None = None, settle: bool = False) -> DataFrame:
    """All that a stateful stream emits until it has read its backlog.

    State lives in RocksDB, offsets and state in a checkpoint. Every micro-batch
    is shown in part by ``show`` and logged; one that runs again replaces its own output.
    In update mode a group comes once for each micro-batch that touched it.
    With ``stop_after`` the stream is stopped after so many micro-batches and
    resumed. With ``settle`` a last batch without data lets the watermark reach
    the end of the backlog, for streams that emit rows when their time is up.
    """
    spark = plan.sparkSession
    location, checkpoint = new_location(spark, name), new_location(spark, f"{name}-checkpoint")
    settings = STATEFUL_STREAM | {"spark.sql.streaming.noDataMicroBatches.enabled": str(settle).lower()}

    def run() -> StreamingQuery:
        log = replay_safe_parquet(location, "micro_batch")
        with settings_of(spark, settings):
            return jobs.each_batch(plan, fan_out(log, show) if show else log, checkpoint, "available_now", mode)

    drain_whole(spark, run, stop_after)
    return latest_writes(spark.read.parquet(location), "micro_batch").drop("micro_batch")


def dealt_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Stored window counts dealt out by key, to more tasks than the session's setting if they are many."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(tasks, math.ceil(rows.count() / WINDOWS_PER_TASK)), *keys)


def counted_events(events: DataFrame, delay: str, size: str, stop_after: int | None = None) -> DataFrame:
    """``(user_id, product_id, action, window_start, window_end, before, batch_id)``: each distinct event with its first batch.

    ``before`` is how many events its key and window had counted before it.
    ``events`` is an ``admitted_stream``. The stream's state holds, for each key
    and window, the distinct times seen and the batches that brought them, so a
    count after any batch can be read off it however the backlog was cut.
    """
    keys = ["user_id", "product_id", "action"]
    window = F.window("event_timestamp", size).alias("window")
    held = (
        events.where(F.col("event_timestamp").isNotNull()).withWatermark("event_timestamp", delay)
        .groupBy(*keys, window).agg(F.collect_set(F.struct("event_timestamp", "batch_id")).alias("seen"))
    )
    log = flatten_window(caught_up(held, "slot-changes", "update", show=None, stop_after=stop_after))
    keys += ["window_start", "window_end"]
    latest = dealt_by(log, keys[:-1]).groupBy(*keys).agg(F.max_by("seen", F.size("seen")).alias("seen"))
    # A repeated event counts in its first batch: the first of equal times, in order.
    in_order = latest.withColumn("seen", F.array_sort("seen"))
    first = "filter(seen, (s, i) -> i = 0 OR seen[greatest(i - 1, 0)].event_timestamp <> s.event_timestamp)"
    batches = in_order.select(*keys, F.expr(f"array_sort({first}.batch_id)").alias("batches"))
    return batches.select(*keys, F.posexplode("batches").alias("before", "batch_id"))


def slot_changes(events: DataFrame, delay: str, size: str, stop_after: int | None = None) -> DataFrame:
    """``(batch_id, user_id, product_id, action, window_start, window_end, count)``: each change of a window's count."""
    keys = ["batch_id", "user_id", "product_id", "action", "window_start", "window_end"]
    counted = counted_events(events, delay, size, stop_after)
    return counted.groupBy(*keys).agg((F.max("before") + 1).cast("bigint").alias("count"))


def message_accounts(messages: DataFrame, seconds: int, delay: str, size: str) -> DataFrame:
    """What became of the messages of each batch of the counting job.

    ``undated`` messages have no event time, ``late`` ones came after their
    batch's watermark ``late_before``, ``repeated`` ones equal an event that
    counts already, and the rest are ``counted``; the four add up to
    ``messages``. ``changed_rows`` is the number of window counts that the batch
    changed. Shares of each slot are logged while the streams run, safe against replays.
    """
    events = decoded_topic(messages)
    marks = slot_marks(events, seconds, delay)

    def report(batch: DataFrame) -> DataFrame:
        return batch.join(size_checked_broadcast(marks), "slot").groupBy("slot").agg(
            F.count("*").alias("messages"), F.count_if(F.col("event_timestamp").isNull()).alias("undated"),
            F.count_if(is_late()).alias("late"),
        )

    log = logged_slots(events, report, seconds)
    read = log.groupBy("slot").agg(*[F.sum(c).alias(c) for c in ("messages", "undated", "late")])
    keys = ["batch_id", "user_id", "product_id", "action", "window_start"]
    counted = counted_events(admitted_stream(events, marks, seconds), delay, size).groupBy(*keys).count()
    per_batch = counted.groupBy("batch_id").agg(F.sum("count").alias("counted"), F.count("*").alias("changed_rows"))
    accounts = read.join(marks, "slot").join(per_batch, "batch_id", "left").fillna(0, ["counted", "changed_rows"])
    return accounts.select(
        "batch_id", F.timestamp_micros(F.col("slot") * F.lit(seconds * MICROS)).alias("slot_start"),
        F.timestamp_micros("late_us").alias("late_before"), "messages", "undated", "late",
        (F.col("messages") - F.col("undated") - F.col("late") - F.col("counted")).alias("repeated"), "counted", "changed_rows",
    )


def distinct_admitted(messages: DataFrame, seconds: int, delay: str) -> DataFrame:
    """Distinct events that were not late; those without a time are never late."""
    events = admitted_events(messages, seconds, delay)
    return caught_up(events.withWatermark("event_timestamp", delay).dropDuplicates(EVENT_FIELDS), "distinct-events")


def late_drops(messages: DataFrame, seconds: int, delay: str) -> DataFrame:
    """``(batch_id, slot_start, messages, dropped)``: what each batch read and left out as late."""
    events = decoded_topic(messages)
    marks = slot_marks(events, seconds, delay)

    def report(batch: DataFrame) -> DataFrame:
        return batch.join(size_checked_broadcast(marks), "slot").groupBy("slot").agg(F.count("*").alias("messages"), F.count_if(is_late()).alias("dropped"))

    log = logged_slots(events, report, seconds)
    totals = log.groupBy("slot").agg(F.sum("messages").alias("messages"), F.sum("dropped").alias("dropped"))
    return totals.join(marks, "slot").select(
        "batch_id", F.timestamp_micros(F.col("slot") * F.lit(seconds * MICROS)).alias("slot_start"),
        "messages", "dropped",
    )


def view_purchases(messages: DataFrame, within: str, seconds: int, delay: str) -> DataFrame:
    """Purchases joined, stream to stream, with the same user's views of the product shortly before."""
    events = admitted_events(messages, seconds, delay)
    return caught_up(jobs.view_purchase_pairs(events, within, delay), "view-purchases")


def abandoned_carts(messages: DataFrame, within: str, seconds: int, delay: str) -> DataFrame:
    """Cart adds without a purchase in time, as far as the backlog decides them."""
    events = admitted_events(messages, seconds, delay)
    return caught_up(jobs.abandoned_carts(events, within, delay), "abandoned-carts", settle=True)


def republished(messages: DataFrame, seconds: int, delay: str) -> DataFrame:
    """``(key, value)`` of the clean topic: complete events that were not late, each once."""
    spark = messages.sparkSession
    events = admitted_events(messages, seconds, delay)
    clean = events.dropna().withWatermark("event_timestamp", delay).dropDuplicates(EVENT_FIELDS)
    topic = new_location(spark, "clean-topic")
    checkpoint = new_location(spark, "clean-topic-checkpoint")
    drain_whole(spark, lambda: jobs.publish_job(clean, checkpoint, topic, trigger="available_now"))
    return spark.read.schema("key STRING, value STRING").json(topic)


def tumbling_counts(messages: DataFrame, seconds: int, delay: str, size: str, excluded_user: int = 1) -> DataFrame:
    """Prepared events per product, action and window; a window takes rows until the watermark passes its end."""
    marks = slot_marks(decode_messages(messages, keep=["timestamp"]), seconds, delay, excluded_user)
    events = prepared_from_messages(with_marks(messages, marks, seconds), excluded_user, ["late_us"])
    width = duration_seconds(size) * MICROS
    window_end = (floor_div(F.unix_micros("event_timestamp"), width) + 1) * F.lit(width)
    is_open = F.col("late_us").isNull() | (window_end > F.col("late_us"))
    counts = jobs.watermark_counts_stream(
        events.where(F.col("event_timestamp").isNotNull() & is_open).drop("late_us"), delay, size
    )
    keys = ["product_id", "action", "window_start", "window_end"]
    busiest_first = print_sorted([F.desc("count")])
    return caught_up(counts, "window-counts", "update", busiest_first).groupBy(*keys).agg(F.max("count").alias("count"))


def first_per_action(messages: DataFrame, seconds: int, delay: str = "0 seconds") -> DataFrame:
    """One prepared event per distinct action, from the first batch that has one. The state is kept forever."""
    marks = slot_marks(decode_messages(messages, keep=["timestamp"]), seconds, delay)
    events = prepared_from_messages(with_marks(messages, marks, seconds), keep_cols=["batch_id"])
    event = F.struct("batch_id", "user_id", "product_id", "event_timestamp", "minute", "second")
    first = events.groupBy("action").agg(F.min_by(event, "batch_id").alias("event"))
    seen = caught_up(first, "first-actions", "update").groupBy("action")
    return seen.agg(F.min_by("event", "event.batch_id").alias("event")).select("action", "event.*")
