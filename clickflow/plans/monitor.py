"""Reports on running streams: offsets read per batch and the state kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.operators.events import EVENT_FIELDS, decode_messages
from clickflow.session import ROCKSDB_STATE, settings_of
from clickflow.streaming import jobs
from clickflow.streaming.sinks import append_parquet


def offsets_log(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The checkpoint's offset log: per batch, its watermark, trigger time and source offsets.

    Each file ``offsets/<batch>`` holds a version line, a metadata object and
    one offset object per source.
    """
    raw = spark.read.text(f"{checkpoint}/offsets").withColumn("file", F.input_file_name())
    lines = raw.withColumn("batch_id", F.regexp_extract("file", r"/(\d+)$", 1).cast("bigint"))
    meta = lines.where(F.col("value").contains("batchWatermarkMs")).select(
        "batch_id",
        F.get_json_object("value", "$.batchWatermarkMs").cast("bigint").alias("watermark_ms"),
        F.timestamp_millis(F.get_json_object("value", "$.batchTimestampMs").cast("bigint")).alias("batch_time"),
    )
    sources = lines.where(~F.col("value").contains("batchWatermarkMs") & F.col("value").startswith("{")).select(
        "batch_id", F.col("value").alias("source_offset")
    )
    return meta.join(sources, "batch_id", "left")


def partition_progress(batch: DataFrame) -> DataFrame:
    """Greatest offset read per topic partition in one micro-batch."""
    return batch.groupBy("topic", "partition").agg(F.max("offset").alias("max_offset"),
                                                   F.count("*").alias("messages"))


def checkpoint_offsets(spark: SparkSession, messages: DataFrame, checkpoint: str, report: str) -> DataFrame:
    """Run a checkpointed stream and report how far each batch had read per partition.

    ``read_offset`` is the greatest offset consumed in the partition up to and
    including the batch; batch time and watermark come from the checkpoint.
    """
    def record(df: DataFrame, batch_id: int) -> None:
        append_parquet(report)(partition_progress(df).withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    jobs.run_batches(messages, record, checkpoint, "available_now")
    per_batch = spark.read.parquet(report)
    w = Window.partitionBy("topic", "partition").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    progress = per_batch.withColumn("read_offset", F.max("max_offset").over(w))
    log = offsets_log(spark, checkpoint).select("batch_id", "batch_time", "watermark_ms")
    return progress.join(log, "batch_id", "left").select(
        "batch_id", "topic", "partition", "messages", "read_offset", "batch_time", "watermark_ms"
    )


def state_contents(spark: SparkSession, messages: DataFrame, checkpoint: str,
                   delay: str = "10 minutes", size: str = "10 minutes") -> DataFrame:
    """Run the deployed job's stateful plan, then list what its state stores hold.

    One row per state entry: ``store`` is ``dedup`` (a distinct event still
    inside the watermark) or ``window`` (an open window count).
    """
    decoded = decode_messages(messages, keep=[])
    counts = (
        decoded.withWatermark("event_timestamp", delay)
        .dropDuplicates(EVENT_FIELDS)
        .groupBy("user_id", "product_id", "action", F.window("event_timestamp", size).alias("window"))
        .count()
    )
    def consume(df: DataFrame, batch_id: int) -> None:
        # Run the batch so that every state store commits its version.
        df.write.format("noop").mode("overwrite").save()

    with settings_of(spark, ROCKSDB_STATE):
        query = jobs.each_batch(counts, consume, checkpoint, "available_now", "update")
    jobs.drain(query)
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = {r["operatorName"]: r["operatorId"] for r in meta.select("operatorId", "operatorName").collect()}
    out = None
    for name, op in ops.items():
        state = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
        if name.startswith("dedupe"):
            rows = state.select(
                F.lit("dedup").alias("store"), "key.user_id", "key.product_id", "key.action",
                "key.event_timestamp", F.lit(None).cast("timestamp").alias("window_start"),
                F.lit(None).cast("timestamp").alias("window_end"), F.lit(None).cast("bigint").alias("count"),
            )
        else:
            rows = state.select(
                F.lit("window").alias("store"), "key.user_id", "key.product_id", "key.action",
                F.lit(None).cast("timestamp").alias("event_timestamp"),
                F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
                F.col("value.count").cast("bigint").alias("count"),
            )
        out = rows if out is None else out.unionByName(rows)
    return out
