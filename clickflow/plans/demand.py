"""Product reports over the whole topic: what to recommend, what is trending, how many shoppers saw it.

Late and repeated messages are part of the topic and change none of these, as
every event counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import demand
from clickflow.operators.events import decode_messages
from clickflow.session import use_utc
from clickflow.sources.tables import read_table, stored


def shopper_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return demand.shopper_events(decode_messages(read_table(spark, base_dir, "messages")))


def next_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products that shoppers most often went on to from each product."""
    return demand.next_products(shopper_events(spark, base_dir), read_table(spark, base_dir, "products"))


def trending_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10-minute window, the ten products that drew the most shoppers above their usual number."""
    return demand.trending_products(shopper_events(spark, base_dir), read_table(spark, base_dir, "products"))


def visitor_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different shoppers of each product, by hour and to date, estimated from stored summaries."""
    summaries = stored(demand.reach_summaries(shopper_events(spark, base_dir)), "reach-summaries")
    return demand.visitor_reach(summaries)
