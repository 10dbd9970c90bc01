"""Enrichment joins against the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a dimension only when the optimizer's size estimate is below this.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df``, or None when it has none."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def size_checked_broadcast(dim: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast of ``dim`` only if its estimated size is under ``limit``.

    Beyond the limit the join is left to the planner and adaptive execution,
    which shuffle both sides and split skewed partitions at run time.
    """
    size = estimated_bytes(dim)
    if size is not None and size <= limit:
        return F.broadcast(dim)
    return dim


def product_names(products: DataFrame) -> DataFrame:
    """``(product_id, product_name)`` from a catalog; ids compare as numbers."""
    return products.select(F.col("product_id").cast("bigint").alias("dim_product_id"), "product_name")


def enrich(
    events: DataFrame,
    products: DataFrame,
    how: str = "left",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Attach ``product_name`` to events by product id.

    ``how`` is ``left`` (unmatched events keep a null name) or ``inner``
    (events without a catalog match are left out). The event's own
    ``product_id`` type is kept. Works on a stream joined to a static catalog.
    """
    dim = size_checked_broadcast(product_names(products), broadcast_limit)
    joined = events.join(
        dim, events["product_id"].cast("bigint") == dim["dim_product_id"], how
    )
    return joined.drop("dim_product_id")


def unmatched_products(decoded: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids that events name but the catalog lacks, with how often each is seen.

    Aggregates per product first, so the anti-join sees one row per id rather
    than one per message.
    """
    per_product = (
        decoded.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("messages"),
            F.countDistinct("user_id").alias("users"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    ids = products.select(F.col("product_id").cast("bigint").alias("dim_product_id"))
    return per_product.join(
        ids, per_product["product_id"].cast("bigint") == ids["dim_product_id"], "left_anti"
    )
