"""Event-time window aggregates over click events.

These are the shuffle stages of the engine. Each groups on the full key plus
the window, so partial (map-side) aggregation runs before the shuffle and no
single user or product lands in one task: the crawler account's rows spread
over its many product and window keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.events import EVENT_FIELDS


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace the window struct with ``window_start`` and ``window_end`` columns."""
    others = [c for c in df.columns if c != window_col]
    return df.select(
        *others,
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
    )


def window_counts(
    events: DataFrame,
    keys: list[str],
    time_col: str = "event_timestamp",
    size: str = "10 minutes",
    slide: str | None = None,
) -> DataFrame:
    """Rows per key and event-time window; rows with a null time are dropped.

    Windows are half-open and aligned to the epoch. With ``slide`` shorter than
    ``size`` every row falls in size/slide windows.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    counted = events.groupBy(*keys, win.alias("window")).count()
    return flatten_window(counted).select(*keys, "window_start", "window_end", "count")


def distinct_events(events: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Events equal in all identifying fields count once (nulls compare equal)."""
    return events.dropDuplicates(fields or EVENT_FIELDS)


def timed_distinct_events(decoded: DataFrame) -> DataFrame:
    """Distinct decoded events that have an event time."""
    return distinct_events(
        decoded.where(F.col("event_timestamp").isNotNull()).select(*EVENT_FIELDS)
    )


def activity_counts(distinct: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Distinct events per user, product, action and tumbling window."""
    return window_counts(distinct, ["user_id", "product_id", "action"], size=size)


def action_count(action: str) -> Column:
    return F.count_if(F.col("action") == F.lit(action))


def product_window_funnel(decoded: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Views, cart adds, purchases and other actions per product and window.

    Counts distinct events; events without a time or product are dropped.
    """
    distinct = distinct_events(
        decoded.where(F.col("event_timestamp").isNotNull() & F.col("product_id").isNotNull())
        .select(*EVENT_FIELDS)
    )
    named = F.col("action").isin("view", "add_to_cart", "purchase")
    agg = distinct.groupBy("product_id", F.window("event_timestamp", size).alias("window")).agg(
        action_count("view").alias("views"),
        action_count("add_to_cart").alias("cart_adds"),
        action_count("purchase").alias("purchases"),
        F.count_if(~named | F.col("action").isNull()).alias("other"),
    )
    return flatten_window(agg).select(
        "product_id", "window_start", "window_end", "views", "cart_adds", "purchases", "other"
    )


def window_value_stats(decoded: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Distinct events, distinct users and first and last event time per window.

    Distinct users come from an exact two-level aggregate that Spark plans
    itself (group by key and user first, then by key), so a busy window never
    collects its users into one task.
    """
    distinct = timed_distinct_events(decoded)
    agg = distinct.groupBy(
        "product_id", "action", F.window("event_timestamp", size).alias("window")
    ).agg(
        F.count("*").alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    return flatten_window(agg).select(
        "product_id", "action", "window_start", "window_end", "events", "users",
        "first_event", "last_event",
    )


def minute_counts(prepared: DataFrame) -> DataFrame:
    """Running count by minute of the hour (09:05 and 10:05 share minute 5)."""
    return prepared.groupBy("minute").count()


def count_by_action(df: DataFrame) -> DataFrame:
    """Rows per action value; one definition for a table and for a stream."""
    return df.groupBy("action").count()


def batch_action_counts(batch: DataFrame) -> DataFrame:
    """Views, cart adds, purchases and all rows of one batch, in a single pass."""
    return batch.agg(
        action_count("VIEW").alias("views"),
        action_count("ADD_TO_CART").alias("cart_adds"),
        action_count("PURCHASE").alias("purchases"),
        F.count("*").alias("total"),
    )
