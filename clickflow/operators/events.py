"""Per-message transforms: decode, validate, filter and prepare click events.

Each is a narrow transformation (no shuffle) and works on a batch or a
streaming DataFrame of topic messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.payload import (
    event_of,
    event_time,
    is_object,
    minute_of_hour,
    objects,
    payload_text,
    second_of_minute,
)
from clickflow.schemas import CLICK_EVENT_DDL, PREPARED_COLUMNS

POSITION_COLUMNS = ["topic", "partition", "offset", "timestamp"]
EVENT_FIELDS = ["user_id", "product_id", "action", "event_timestamp"]


def with_payload(messages: DataFrame, ddl: str = CLICK_EVENT_DDL) -> DataFrame:
    """Add the decoded payload struct ``event`` (times still as text).

    The parsed text passes through a one-element ``explode``. Without it, each
    use of a field, in a filter above all, would parse the payload once more.
    """
    text = payload_text("value")
    parsed = messages.select("*", F.explode(F.array(objects(text, ddl))).alias("__found"))
    return parsed.withColumn("event", event_of(F.col("__found"), text)).drop("__found")


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed click events, one per message, keeping the message's position.

    Returns ``topic, partition, offset, timestamp`` (or ``keep``) followed by
    ``user_id INT, product_id INT, action STRING, event_timestamp TIMESTAMP``.
    The time passes through a one-element ``explode`` for the same reason as the
    payload: filters and watermarks use it several times.
    """
    keep = POSITION_COLUMNS if keep is None else keep
    return with_payload(messages).select(
        *keep,
        F.col("event.user_id").alias("user_id"),
        F.col("event.product_id").alias("product_id"),
        F.col("event.action").alias("action"),
        F.explode(F.array(event_time(F.col("event.event_timestamp")))).alias("event_timestamp"),
    )


def decode_raw_time(messages: DataFrame, keep_cols: list[str] | None = None) -> DataFrame:
    """Decoded click events with ``event_timestamp`` still the payload's text."""
    return with_payload(messages).select(*(keep_cols or []), "event.*")


def check_messages(messages: DataFrame) -> DataFrame:
    """Every message's position, decoded event, ``reason`` for rejecting it and ``payload`` text.

    The reason is the first that applies: ``empty`` (null or no bytes),
    ``malformed`` (not one well-formed object), ``field`` (an id or the action is
    null) or ``time``; a complete event has none. Each payload is parsed once; only
    incomplete events are parsed again, to tell bad syntax from a bad field.
    """
    text = payload_text("value")
    typed = with_payload(messages).select(
        *POSITION_COLUMNS, "event.user_id", "event.product_id", "event.action",
        event_time(F.col("event.event_timestamp")).alias("event_timestamp"), "value",
    )
    has_fields = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("action").isNotNull()
    reason = (
        F.when(has_fields & F.col("event_timestamp").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("empty"))
        .when(~is_object(text), F.lit("malformed"))
        .when(~has_fields, F.lit("field"))
        .otherwise(F.lit("time"))
    )
    # As in with_payload, the explode keeps filters on the reason from working it out again.
    return typed.select(*POSITION_COLUMNS, *EVENT_FIELDS, F.explode(F.array(reason)).alias("reason"), text.alias("payload"))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(complete decoded events, rejected messages) of what ``check_messages`` gives."""
    complete = checked.where(F.col("reason").isNull()).select(*POSITION_COLUMNS, *EVENT_FIELDS)
    return complete, checked.where(F.col("reason").isNotNull()).select(*POSITION_COLUMNS, "reason", "payload")


def split_quarantine(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages as (complete decoded events, rejected messages with their reason)."""
    return split_checked(check_messages(messages))


def exclude_user(events: DataFrame, user_id: int = 1) -> DataFrame:
    """Drop one account's events; rows with a null user are dropped as well."""
    return events.where(F.col("user_id") != F.lit(user_id))


def prepare_events(events: DataFrame, keep_cols: list[str] | None = None) -> DataFrame:
    """Typed time, its UTC minute and second, and the action upper-cased.

    ``events`` holds decoded fields with ``event_timestamp`` as text.
    """
    ts = event_time(F.col("event_timestamp"))
    return events.select(
        *(keep_cols or []),
        "user_id",
        "product_id",
        F.upper(F.col("action")).alias("action"),
        ts.alias("event_timestamp"),
        minute_of_hour(ts).alias("minute"),
        second_of_minute(ts).alias("second"),
    )


def prepared_from_messages(messages: DataFrame, excluded_user: int = 1,
                           keep_cols: list[str] | None = None) -> DataFrame:
    """The tutorial's prepared events straight from topic messages.

    ``keep_cols`` are message columns carried in front of the event columns.
    """
    decoded = decode_raw_time(messages, keep_cols)
    return prepare_events(exclude_user(decoded, excluded_user), keep_cols)


def filter_action(prepared: DataFrame, action: str = "VIEW") -> DataFrame:
    """Events of one action, compared exactly (case and spaces matter)."""
    return prepared.where(F.col("action") == F.lit(action))


__all__ = [
    "EVENT_FIELDS",
    "POSITION_COLUMNS",
    "PREPARED_COLUMNS",
    "check_messages",
    "decode_messages",
    "decode_raw_time",
    "exclude_user",
    "filter_action",
    "prepare_events",
    "prepared_from_messages",
    "split_quarantine",
    "with_payload",
]
