"""Encoding of click events as strict JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six fraction digits, so that the microsecond, part of an event's identity,
# survives a round trip.
MICROSECOND_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def event_json(
    user_id: Column | str = "user_id",
    product_id: Column | str = "product_id",
    action: Column | str = "action",
    event_timestamp: Column | str = "event_timestamp",
) -> Column:
    """One click event as compact, strict JSON with its time in UTC.

    Members come in the order user_id, product_id, action, event_timestamp and
    null members are left out.
    """
    return F.to_json(
        F.struct(
            F.col(user_id).alias("user_id") if isinstance(user_id, str) else user_id.alias("user_id"),
            F.col(product_id).alias("product_id") if isinstance(product_id, str) else product_id.alias("product_id"),
            F.col(action).alias("action") if isinstance(action, str) else action.alias("action"),
            (F.col(event_timestamp) if isinstance(event_timestamp, str) else event_timestamp).alias("event_timestamp"),
        ),
        {"timestampFormat": MICROSECOND_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )


def random_key() -> Column:
    """A fresh random UUID per row, in canonical lower-case text."""
    return F.expr("uuid()")
