"""The built product dimension: ids in a range, named ``Product <id>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def product_dimension(
    spark: SparkSession, start: int = 1, stop: int = 101, step: int = 1
) -> DataFrame:
    """``(product_id BIGINT, product_name STRING)`` for ids ``range(start, stop, step)``."""
    return spark.range(start, stop, step).select(
        F.col("id").alias("product_id"),
        F.concat(F.lit("Product "), F.col("id").cast("string")).alias("product_name"),
    )
