"""Structured Streaming jobs over the click topic.

Every job takes a streaming DataFrame of topic messages (from Kafka or from
archived files, see ``clickflow.sources.topic``), builds its plan from the same
operators as the batch queries, and starts a ``StreamingQuery`` with its own
checkpoint. Callers wait on the query with ``drain`` or ``awaitTermination``.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.encode import event_json, random_key
from clickflow.functions.payload import parse_payload, payload_text
from clickflow.operators.events import (
    EVENT_FIELDS,
    decode_messages,
    exclude_user,
    prepare_events,
    prepared_from_messages,
)
from clickflow.operators.joins import enrich
from clickflow.operators.windows import flatten_window, window_counts
from clickflow.schemas import ACTIVITY_COLUMNS
from clickflow.session import STATEFUL_STREAM, settings_of
from clickflow.streaming.sinks import BatchFn, print_batch

# ------------------------------------------------------------------ running


def trigger_options(trigger: str | None) -> dict:
    """Keyword arguments of ``DataStreamWriter.trigger`` for a trigger spec.

    ``None`` runs batches as fast as possible; ``"available_now"`` drains the
    backlog in several batches and stops; ``"once"`` runs one batch and stops;
    ``"continuous:<interval>"`` uses the low-latency continuous engine; any
    other text is a processing-time interval such as ``"20 seconds"``.
    """
    if trigger is None:
        return {}
    if trigger == "available_now":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    if trigger.startswith("continuous:"):
        return {"continuous": trigger.split(":", 1)[1]}
    return {"processingTime": trigger}


def start(writer, trigger: str | None, checkpoint: str | None, name: str | None = None,
          path: str | None = None) -> StreamingQuery:
    opts = trigger_options(trigger)
    if opts:
        writer = writer.trigger(**opts)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.start(path) if path else writer.start()


def drain(query: StreamingQuery, timeout: float | None = None, idle_polls: int = 2) -> StreamingQuery:
    """Wait until a query has processed everything available, then stop it.

    Queries with the once or available-now trigger stop by themselves; others
    are stopped once no new data is waiting and the last batch had none left.
    There is no time limit unless ``timeout`` (seconds) sets one.
    """
    deadline = math.inf if timeout is None else time.time() + timeout
    idle = 0
    while query.isActive and time.time() < deadline:
        if query.awaitTermination(0.5):
            break
        status = query.status
        if not status["isDataAvailable"] and not status["isTriggerActive"] and query.lastProgress:
            idle += 1
            if idle >= idle_polls:
                query.stop()
                break
        else:
            idle = 0
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not drain in {timeout} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def stop_after(query: StreamingQuery, batches: int) -> None:
    """Stop a query once it has finished ``batches`` micro-batches, or all there were."""
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < batches - 1):
        query.awaitTermination(0.05)
    query.stop()


# ------------------------------------------------------------------ the deployed job


def activity_counts_stream(
    messages: DataFrame,
    products: DataFrame,
    delay: str = "10 minutes",
    size: str = "10 minutes",
) -> DataFrame:
    """The deployed job's plan: decode, then ``named_counts``."""
    return named_counts(decode_messages(messages, keep=[]), products, delay, size)


def named_counts(events: DataFrame, products: DataFrame, delay: str = "10 minutes",
                 size: str = "10 minutes") -> DataFrame:
    """Distinct events per user, product, action and window, with the product's name.

    Dedup and the windowed count share one watermark, so both states expire
    with it. Product names are attached after the aggregate, so each changed
    group is joined once per batch.
    """
    counts = (
        events.withWatermark("event_timestamp", delay)
        .dropDuplicates(EVENT_FIELDS)
        .groupBy("user_id", "product_id", "action", F.window("event_timestamp", size).alias("window"))
        .count()
    )
    flat = flatten_window(counts)
    return enrich(flat, products, "left").select(*ACTIVITY_COLUMNS)


def on_time_counts(events: DataFrame, products: DataFrame, delay: str = "10 minutes",
                   size: str = "10 minutes") -> DataFrame:
    """``named_counts`` of events without late ones, which takes one state instead of two.

    Each window's state holds the distinct times of its events, so every event is
    shuffled, looked up and stored once. A window stays open longer than the
    dedup of ``named_counts`` would take an event: leave out late events before.
    """
    counts = (
        events.withWatermark("event_timestamp", delay)
        .groupBy("user_id", "product_id", "action", F.window("event_timestamp", size).alias("window"))
        .agg(F.size(F.collect_set("event_timestamp")).cast("bigint").alias("count"))
    )
    return enrich(flatten_window(counts), products, "left").select(*ACTIVITY_COLUMNS)


def activity_job(
    messages: DataFrame,
    products: DataFrame,
    sink: BatchFn,
    checkpoint: str,
    trigger: str | None = "20 seconds",
    delay: str = "10 minutes",
    size: str = "10 minutes",
    show: bool = True,
) -> StreamingQuery:
    """Start the deployed job: changed window counts upserted every trigger."""
    return upsert_job(activity_counts_stream(messages, products, delay, size), sink, checkpoint, trigger, show)


def upsert_job(counts: DataFrame, sink: BatchFn, checkpoint: str, trigger: str | None = "20 seconds",
               show: bool = True) -> StreamingQuery:
    """Hand the changed rows of ``counts`` to ``sink`` every trigger, and print some of them.

    Operator state lives in RocksDB; offsets and state are checkpointed, so
    a restart resumes with no loss and, as counts are cumulative and upserts
    replace, no double count.
    """

    def each(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            sink(df, batch_id)  # first, since printing alone would compute one part of the batch on its own
            if show:
                print_batch(df, batch_id)
        finally:
            df.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(each)
    # A query keeps the settings that it was started with.
    with settings_of(counts.sparkSession, STATEFUL_STREAM):
        return start(writer, trigger, checkpoint, name=None)


# ------------------------------------------------------------------ tutorial streams


def prepared_stream(messages: DataFrame) -> DataFrame:
    """Prepared events: user 1 removed, typed time, minute, second, upper-cased action."""
    return prepared_from_messages(messages)


def map_only_stream(messages: DataFrame) -> DataFrame:
    """Prepared events by projections and filters alone, all that the continuous engine runs."""
    event = messages.select(parse_payload(payload_text("value")).alias("event"))
    return prepare_events(exclude_user(event.select("event.*")))


def each_batch(df: DataFrame, fn: BatchFn, checkpoint: str | None, trigger: str | None = None,
               mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch of ``df``."""
    return start(df.writeStream.outputMode(mode).foreachBatch(fn), trigger, checkpoint)


def file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
              partition_by: list[str] | None = None, rows_per_file: int = 0) -> StreamingQuery:
    """Append rows as Parquet files, of at most ``rows_per_file`` rows if given; the sink's
    own log of committed files makes the output exactly once across restarts."""
    writer = df.writeStream.format("parquet").outputMode("append").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, trigger, checkpoint, path=path)


def memory_sink(df: DataFrame, name: str, mode: str = "append", trigger: str | None = None,
                checkpoint: str | None = None) -> StreamingQuery:
    """Keep results in the driver-side table ``name``: only for small results such as previews."""
    return start(df.writeStream.format("memory").outputMode(mode), trigger, checkpoint, name=name)


def console_sink(df: DataFrame, mode: str = "append", trigger: str | None = None,
                 rows: int = 20, checkpoint: str | None = None) -> StreamingQuery:
    """Print each batch's first ``rows`` rows on the driver's console."""
    writer = df.writeStream.format("console").outputMode(mode).option("numRows", rows).option("truncate", False)
    return start(writer, trigger, checkpoint)


def event_log_job(messages: DataFrame, location: str, checkpoint: str, base_version: int,
                  trigger: str | None = "10 seconds") -> StreamingQuery:
    """Append prepared events to the versioned event table, one version per batch."""
    from clickflow.streaming.sinks import version_append

    return each_batch(prepared_stream(messages), version_append(location, base_version), checkpoint, trigger)


def foreach_rows(df: DataFrame, writer, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Hand each row to ``writer`` (with open/process/close) on the workers.

    The writer's class is shipped by value, so the workers need not have its
    module installed.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(type(writer).__module__)
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)
    return start(df.writeStream.foreach(writer), trigger, checkpoint)


def sliding_counts_stream(prepared: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Counts per product and action in sliding windows. No watermark, so the state never shrinks."""
    return window_counts(prepared, ["product_id", "action"], size=size, slide=slide)


def watermark_counts_stream(prepared: DataFrame, delay: str = "5 minutes", size: str = "10 minutes") -> DataFrame:
    """Tumbling counts whose windows close, and stop accepting rows, with the watermark."""
    return window_counts(prepared.withWatermark("event_timestamp", delay), ["product_id", "action"], size=size)


def first_seen_stream(prepared: DataFrame) -> DataFrame:
    """One event per distinct action value, ever; the seen values are kept forever."""
    return prepared.dropDuplicates(["action"])


def known_of_action(timed: DataFrame, action: str) -> DataFrame:
    """Events of one action with a user, product and time, under a watermark that follows every event.

    A filter on other columns alone would move below the watermark, which would
    then wait for this action.
    """
    known = (F.col("action") == action) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    return timed.where(F.when(known, F.col("event_timestamp")).isNotNull())


def view_purchase_stream(messages: DataFrame, within: str = "10 minutes", delay: str = "10 minutes") -> DataFrame:
    """``view_purchase_pairs`` of a stream of messages."""
    return view_purchase_pairs(decode_messages(messages, keep=[]), within, delay)


def view_purchase_pairs(events: DataFrame, within: str = "10 minutes", delay: str = "10 minutes") -> DataFrame:
    """Stream-stream join of each purchase to the same user's views of the product before it.

    Both sides carry a watermark and the condition bounds the time gap, so
    join state older than the watermark is dropped; pairs are emitted once,
    in append mode.
    """
    timed = events.withWatermark("event_timestamp", delay)
    views = known_of_action(timed, "view").dropDuplicates(EVENT_FIELDS).select(
        F.col("user_id").alias("v_user"), F.col("product_id").alias("v_product"),
        F.col("event_timestamp").alias("view_time"),
    )
    purchases = known_of_action(timed, "purchase").dropDuplicates(EVENT_FIELDS).select(
        "user_id", "product_id", F.col("event_timestamp").alias("purchase_time"),
    )
    cond = (
        (views["v_user"] == purchases["user_id"])
        & (views["v_product"] == purchases["product_id"])
        & (views["view_time"] <= purchases["purchase_time"])
        & (purchases["purchase_time"] <= views["view_time"] + F.expr(f"INTERVAL {within}"))
    )
    return purchases.join(views, cond, "inner").select("user_id", "product_id", "view_time", "purchase_time")


def abandoned_carts(events: DataFrame, within: str = "30 minutes", delay: str = "10 minutes") -> DataFrame:
    """Cart adds that no purchase of the product by the same user followed in time.

    A left outer stream-stream join: each cart add waits in the join's state and
    comes out, once, when the watermark has passed its last moment.
    """
    timed = events.withWatermark("event_timestamp", delay)
    carts = known_of_action(timed, "add_to_cart").dropDuplicates(EVENT_FIELDS).select(
        "user_id", "product_id", F.col("event_timestamp").alias("cart_time")
    )
    purchases = known_of_action(timed, "purchase").select(
        F.col("user_id").alias("p_user"), F.col("product_id").alias("p_product"),
        F.col("event_timestamp").alias("purchase_time"),
    )
    bought = (
        (carts["user_id"] == purchases["p_user"])
        & (carts["product_id"] == purchases["p_product"])
        & (purchases["purchase_time"] >= carts["cart_time"])
        & (purchases["purchase_time"] <= carts["cart_time"] + F.expr(f"INTERVAL {within}"))
    )
    joined = carts.join(purchases, bought, "left_outer")
    return joined.where(F.col("purchase_time").isNull()).select("user_id", "product_id", "cart_time")


def publish_job(events: DataFrame, checkpoint: str, path: str | None = None,
                topic_options: dict[str, str] | None = None, trigger: str | None = "20 seconds") -> StreamingQuery:
    """Publish events continuously as strict JSON messages under fresh random keys.

    They go to the Kafka topic that ``topic_options`` name, or as JSON lines to
    the folder ``path`` when no broker is reachable.
    """
    out = events.select(random_key().alias("key"), event_json().alias("value")).writeStream.outputMode("append")
    writer = out.format("json") if path else out.format("kafka").options(**(topic_options or {}))
    with settings_of(events.sparkSession, STATEFUL_STREAM):
        return start(writer, trigger, checkpoint, path=path)


def window_report_job(counts: DataFrame, sink: BatchFn, checkpoint: str,
                      trigger: str | None = "10 seconds", order=None, show: bool = True) -> StreamingQuery:
    """Emit changed window counts every trigger (update mode), print each batch
    sorted (count, then product id, both descending, by default) and hand it to ``sink``."""
    order = order or [F.col("count").desc(), F.col("product_id").desc()]

    def each(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            if show:
                print_batch(df.orderBy(*order), batch_id)
            sink(df, batch_id)
        finally:
            df.unpersist()

    return start(counts.writeStream.outputMode("update").foreachBatch(each), trigger, checkpoint)


def run_batches(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: str | None = "available_now", mode: str = "append",
                timeout: float | None = None) -> StreamingQuery:
    """Start ``each_batch`` and wait for it to drain."""
    return drain(each_batch(df, fn, checkpoint, trigger, mode), timeout)
