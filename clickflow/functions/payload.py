"""Decoding of message payloads into typed click-event fields.

All functions return Spark ``Column`` expressions built from built-in
functions, so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.schemas import CLICK_EVENT_DDL

# ISO-8601 time as producers write it: date, 'T' or a space, hh:mm:ss, an
# optional fraction of up to six digits and an optional 'Z' or +hh:mm / -hh:mm.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# The JSON reader gives numbers, booleans and objects as text where text is
# declared. An action that looks like one must be quoted in the payload.
UNQUOTED_LOOK = r"^(-?[0-9]|true\z|false\z|[{\[])"
QUOTED_ACTION = r"""["']action["']\s*:\s*["']"""


def payload_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def objects(text: Column, ddl: str) -> Column:
    """``text`` read as one element of an array that ends with an empty object.

    The JSON reader ignores what follows a complete value. Inside an array such
    a rest is an error, or adds elements, or closes the array before its last
    one: two elements mean exactly one value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",{}]"))
    return F.from_json(wrapped, f"array<struct<{ddl}>>", JSON_OPTIONS)


def parse_payload(text: Column | str, ddl: str = CLICK_EVENT_DDL) -> Column:
    """Decode payload text into a struct of the declared fields.

    Names and strings may use single or double quotes. Text that is not one
    well-formed object (junk, truncated, followed by more text, a bare array,
    Python's ``None``, ``NaN``) gives null; a field of the wrong type (a quoted
    or decimal id, an id beyond 32 bits, an action that is no text) is null on
    its own while the other fields are kept.
    """
    text = F.col(text) if isinstance(text, str) else text
    return event_of(objects(text, ddl), text)


def event_of(found: Column, text: Column) -> Column:
    """The event in ``found``, the ``objects`` of ``text``; null if there is not exactly one."""
    event = F.when(F.size(found) == 2, found[0])
    action = event["action"]
    is_text = ~action.rlike(UNQUOTED_LOOK) | text.rlike(QUOTED_ACTION)
    return event.withField("action", F.when(is_text, action))


def is_object(text: Column | str) -> Column:
    """True when the text is exactly one well-formed JSON object; ``{}`` is one.

    Parsed with a field as text, so only the syntax can fail, not a type.
    """
    text = F.col(text) if isinstance(text, str) else text
    found = objects(text, "user_id STRING")
    return F.coalesce((F.size(found) == 2) & found[0].isNotNull(), F.lit(False))


def event_time(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp; text without an offset is read as UTC.

    Anything that is not of the accepted form gives null instead of failing the
    query, so one bad producer cannot stop a stream.
    """
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT column, negatives included."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def minute_of_hour(ts: Column | str) -> Column:
    """Minute of the hour, 0-59, in UTC whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(floor_div(F.unix_seconds(ts), 60), F.lit(60)).cast("int")


def second_of_minute(ts: Column | str) -> Column:
    """Whole second of the minute, 0-59, fraction cut off, in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.unix_seconds(ts), F.lit(60)).cast("int")
