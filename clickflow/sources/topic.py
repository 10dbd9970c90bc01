"""The click topic: a Kafka subscription, or its messages archived as files.

Both give the consumer's columns ``key, value, topic, partition, offset,
timestamp, timestampType``, so every operator downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.joins import size_checked_broadcast
from clickflow.schemas import MESSAGE_DDL


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    group_id: str | None = None,
    username: str | None = None,
    password: str | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for one topic; credentials come from the caller.

    With a username and password the connection uses SASL PLAIN over TLS.
    ``starting_offsets`` is ``earliest`` to replay the topic or ``latest`` to
    read only what arrives after the start.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id:
        options["kafka.group.id"] = group_id
    if username is not None:
        options.update(
            {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": (
                    "org.apache.kafka.common.security.plain.PlainLoginModule required "
                    f'username="{username}" password="{password}";'
                ),
            }
        )
    if extra:
        options.update(extra)
    return options


def read_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to a topic as an unbounded table (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load()


def read_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a topic's current contents as a bounded table (needs the Kafka connector)."""
    return spark.read.format("kafka").options(**options).load()


def file_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages archived as Parquet files, read as a stream in file order."""
    reader = spark.readStream.schema(MESSAGE_DDL)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    from clickflow.sources.tables import stream_path

    return reader.parquet(stream_path(spark, path))


def new_files_only(spark: SparkSession, messages: DataFrame, path: str, present: str) -> DataFrame:
    """A stream of archived messages without the files that were there when it first started.

    This is what the ``latest`` starting offset does on a broker. ``present``
    stores the list of those files; keep it beside the stream's checkpoint, so
    that a restart leaves out the same ones. ``messages`` is the stream over ``path``.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(present)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        found = spark.read.schema(MESSAGE_DDL).parquet(path).select(F.col("_metadata.file_path").alias("old_file"))
        found.distinct().write.parquet(present)
    old = spark.read.schema("old_file STRING").parquet(present)
    tagged = messages.select("*", F.col("_metadata.file_path").alias("file"))
    return tagged.join(size_checked_broadcast(old), F.col("file") == F.col("old_file"), "left_anti").drop("file")
