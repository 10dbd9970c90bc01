"""A stored table of the keys seen so far, which tells each batch its new ones.

The table is bucketed by key. Finding a batch's new keys shuffles the batch's own
keys only, and reads neither earlier batches nor the log that they came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import new_location
from clickflow.streaming.sinks import BatchFn

# Buckets are read by one task each: at a hundred million keys, half a million per task.
BUCKETS = 200


def key_text(keys: list[str]) -> Column:
    """The key as one text that is never null; keys are equal if every part is, nulls included."""
    return F.to_json(F.struct(*keys))


def create_key_table(spark: SparkSession, name: str, columns: str, buckets: int = BUCKETS) -> None:
    """Create the empty key table ``name`` with ``columns`` (as in SQL) beside the key's text."""
    spark.sql(
        f"CREATE TABLE {name} ({columns}, key_text STRING) USING PARQUET "
        f"CLUSTERED BY (key_text) SORTED BY (key_text) INTO {buckets} BUCKETS LOCATION '{new_location(spark, name)}'"
    )


def unseen(first: DataFrame, name: str) -> DataFrame:
    """Rows of ``first(key_text, ...)`` whose key the table lacks."""
    seen = first.sparkSession.table(name).select("key_text")
    return first.join(seen.hint("merge"), "key_text", "left_anti")


def add_first_seen(name: str, keys: list[str], order_col: str = "version") -> BatchFn:
    """Adds a batch's new keys to the table, each with the least ``order_col`` that it came with.

    Batches come in that order. One that runs again, even after it was cut short
    while it wrote, adds only the keys that are still missing.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        first = df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).withColumn("key_text", key_text(keys))
        new = unseen(first, name)
        new.select(*df.sparkSession.table(name).columns).write.insertInto(name)

    return write


def catch_up(log: DataFrame, name: str, keys: list[str], order_col: str = "version") -> None:
    """Add the new keys of the log's later versions: those from the table's last one on are read, no earlier ones."""
    last = log.sparkSession.table(name).agg(F.max(order_col)).first()[0]
    later = log if last is None else log.where(F.col(order_col) >= last)
    add_first_seen(name, keys, order_col)(later, 0)
