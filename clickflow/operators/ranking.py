"""Top-k and busiest-group reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def busiest_per_group(df: DataFrame, group_col: str, value_col: str = "count") -> DataFrame:
    """Rows whose value equals the greatest in their group, ties all kept.

    The maxima come from a partial aggregate (one row per group), joined back
    on group and value, so no group is ever gathered into one task.
    """
    maxima = df.groupBy(group_col).agg(F.max(value_col).alias("__max"))
    joined = df.join(
        maxima,
        (df[group_col] == maxima[group_col]) & (df[value_col] == maxima["__max"]),
        "left_semi",
    )
    return joined


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_buckets: int = 16,
    salt_cols: list[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked from 1.

    Two rounds: each group is first split into ``salt_buckets`` pieces by a
    hash of ``salt_cols`` and cut to k rows per piece, then the survivors (at
    most k x buckets per group) are ranked. A hot group is thus spread over
    many tasks instead of sorted in one.
    """
    salt_cols = salt_cols or [c for c in df.columns if c not in group_cols]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(final).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("__salt", "__r")


def busiest_first(df: DataFrame, value_col: str = "count") -> DataFrame:
    """Sort by ``value_col``, greatest first (a range shuffle, then local sorts)."""
    return df.orderBy(F.col(value_col).desc())


def sliding_order() -> list[Column]:
    """Count descending, product descending, then action and window ascending, nulls last."""
    return [
        F.col("count").desc_nulls_last(),
        F.col("product_id").desc_nulls_last(),
        F.col("action").asc_nulls_last(),
        F.col("window_start").asc_nulls_last(),
    ]
