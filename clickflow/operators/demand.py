"""What shoppers turn to: next products, trends and reach, from decoded click events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.payload import floor_div
from clickflow.operators.joins import enrich
from clickflow.operators.ranking import top_k_per_group

WINDOW_MICROS = 600 * 1_000_000
BLOCK_MICROS = 3600 * 1_000_000
# Registers of a reach summary, as a power of two: a standard error of 1.6 %.
SUMMARY_SIZE = 12


def shopper_events(decoded: DataFrame, excluded_user: int = 1) -> DataFrame:
    """``(user_id, product_id, event_timestamp)`` of whole events by anyone but ``excluded_user``, repeats included."""
    whole = decoded.select("user_id", "product_id", "event_timestamp").dropna()
    return whole.where(F.col("user_id") != excluded_user)


def neighbours(events: DataFrame) -> DataFrame:
    """``(user_id, before, after)``: each two distinct events of a user that follow one another within an hour.

    Both are structs of ``event_timestamp`` and ``product_id``, and in that order.
    A user's events are sorted hour by hour, so that one who never pauses is not
    sorted by one task; only the first and last event of an hour meet those of others.
    """
    event = F.struct("event_timestamp", "product_id")
    hourly = events.distinct().select(
        "user_id", floor_div(F.unix_micros("event_timestamp"), BLOCK_MICROS).alias("hour"), event.alias("after")
    )
    within = hourly.withColumn("before", F.lag("after").over(Window.partitionBy("user_id", "hour").orderBy("after")))
    ends = hourly.groupBy("user_id", "hour").agg(F.min("after").alias("after"), F.max("after").alias("last"))
    hours = Window.partitionBy("user_id").orderBy("hour")
    across = ends.withColumn("before", F.lag("last").over(hours))
    pairs = within.select("user_id", "before", "after").unionByName(across.select("user_id", "before", "after"))
    apart = F.unix_micros("after.event_timestamp") - F.unix_micros("before.event_timestamp")
    return pairs.where(apart < BLOCK_MICROS)


def next_products(events: DataFrame, products: DataFrame, k: int = 10, within_minutes: int = 30) -> DataFrame:
    """The ``k`` products that shoppers most often went on to from each product, most moves first.

    A move is two neighbouring events of one user, of different products and less
    than ``within_minutes`` (an hour at most) apart.
    """
    apart = F.unix_micros("after.event_timestamp") - F.unix_micros("before.event_timestamp")
    moves = neighbours(events).where(
        (apart < within_minutes * 60_000_000) & (F.col("before.product_id") != F.col("after.product_id"))
    )
    link = ["product_id", "next_product_id"]
    per_user = moves.groupBy(
        F.col("before.product_id").alias("product_id"), F.col("after.product_id").alias("next_product_id"), "user_id"
    ).count()
    links = per_user.groupBy(*link).agg(F.sum("count").alias("moves"), F.count("*").alias("users"))
    order = [F.desc("moves"), F.asc("next_product_id")]
    best = top_k_per_group(links, ["product_id"], order, k, salt_cols=["next_product_id"])
    named = enrich(best.withColumnsRenamed({"product_id": "from_id", "next_product_id": "product_id"}), products)
    return named.select(
        F.col("from_id").alias("product_id"), "rank", F.col("product_id").alias("next_product_id"),
        F.col("product_name").alias("next_product_name"), "moves", "users",
    )


def trending_products(events: DataFrame, products: DataFrame, k: int = 10, past: int = 6) -> DataFrame:
    """Per 10-minute window, the ``k`` products with the most shoppers above their mean of the ``past`` windows before.

    A window without shoppers counts as 0. Rises are compared as whole numbers, ``past`` times as large.
    """
    number = floor_div(F.unix_micros("event_timestamp"), WINDOW_MICROS).alias("number")
    users = events.select("product_id", number, "user_id").distinct().groupBy("product_id", "number").agg(
        F.count("*").alias("users")
    )
    before = Window.partitionBy("product_id").orderBy("number").rangeBetween(-past, -1)
    rising = users.withColumn("past", F.coalesce(F.sum("users").over(before), F.lit(0))).withColumn(
        "scaled_rise", F.col("users") * past - F.col("past")
    ).where("scaled_rise > 0")
    order = [F.desc("scaled_rise"), F.asc("product_id")]
    best = top_k_per_group(rising, ["number"], order, k, salt_cols=["product_id"])
    return enrich(best, products).select(
        F.timestamp_micros(F.col("number") * WINDOW_MICROS).alias("window_start"), "rank", "product_id", "product_name",
        "users", (F.col("past") / past).alias("usual"), (F.col("scaled_rise") / past).alias("rise"),
    )


def reach_summaries(events: DataFrame) -> DataFrame:
    """``(product_id, window_start, shoppers)``: a sketch of the different users per product and 10-minute window.

    Sketches of any windows combine to the users of them all, those who return counted once.
    """
    start = F.window("event_timestamp", "10 minutes").start.alias("window_start")
    return events.groupBy("product_id", start).agg(F.hll_sketch_agg("user_id", SUMMARY_SIZE).alias("shoppers"))


def visitor_reach(summaries: DataFrame) -> DataFrame:
    """Per product and hour with visitors, about how many different ones it had then, and up to the hour's end."""
    hour = F.date_trunc("hour", "window_start").alias("hour_start")
    hourly = summaries.groupBy("product_id", hour).agg(F.hll_union_agg("shoppers").alias("shoppers"))
    so_far = Window.partitionBy("product_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("to_date", F.hll_union_agg("shoppers").over(so_far)).select(
        "product_id", "hour_start", F.hll_sketch_estimate("shoppers").alias("visitors"),
        F.hll_sketch_estimate("to_date").alias("visitors_to_date"),
    )
