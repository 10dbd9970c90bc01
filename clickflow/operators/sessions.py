"""Visits: runs of one user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.payload import floor_div

BLOCK_MICROS = 3600 * 1_000_000


def user_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """One row per visit of distinct, timed events; a pause of ``gap`` or more starts a new one.

    Events are first chained within one user's hour, then the chains, few per
    hour however busy the user is, across hours. So an account that never
    pauses is not sorted by one task. Events without a user are left out.
    """
    pause = F.expr(f"INTERVAL {gap}")
    time = F.col("event_timestamp")
    hour = Window.partitionBy("user_id", "block").orderBy("event_timestamp")
    before = F.lag("event_timestamp").over(hour)
    chained = (
        events.where(F.col("user_id").isNotNull())
        .withColumn("block", floor_div(F.unix_micros(time), BLOCK_MICROS))
        .withColumn("starts", F.when(before.isNull() | (time >= before + pause), time))
        .withColumn("chain", F.max("starts").over(hour))
    )
    chains = chained.groupBy("user_id", "block", "chain").agg(F.max("event_timestamp").alias("chain_end"))
    user = Window.partitionBy("user_id").orderBy("chain")
    last_end = F.lag("chain_end").over(user)
    visits = (
        chains.withColumn("starts", F.when(last_end.isNull() | (F.col("chain") >= last_end + pause), F.col("chain")))
        .select("user_id", "chain", F.max("starts").over(user).alias("session_start"))
    )
    return chained.join(visits, ["user_id", "chain"]).groupBy("user_id", "session_start").agg(
        F.max("event_timestamp").alias("session_end"),
        F.count("*").alias("events"),
        F.countDistinct("product_id").alias("products"),
        F.count_if(F.col("action") == "purchase").alias("purchases"),
    )
