"""Redelivery measurement on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message keys seen in two or more messages.

    Keys compare as bytes and are shown as UTF-8 text. ``distinct_values``
    counts a null value as one value. Grouping by key needs one shuffle; keys
    are random, so it spreads evenly. Values travel as digests, not whole.
    """
    per_key = (
        messages.where(F.col("key").isNotNull())
        .withColumn("value", F.unhex(F.sha2("value", 256)))
        .groupBy("key")
        .agg(
            F.count("*").alias("copies"),
            (F.countDistinct("value") + F.max(F.col("value").isNull().cast("int")))
            .alias("distinct_values"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("copies") >= 2)
    )
    return per_key.select(
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        "copies", "distinct_values", "first_seen", "last_seen",
    )
