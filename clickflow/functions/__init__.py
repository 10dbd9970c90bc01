"""Column expressions: decode payloads, parse times, encode events."""

from clickflow.functions.payload import (
    event_time,
    floor_div,
    minute_of_hour,
    parse_payload,
    payload_text,
    second_of_minute,
)
from clickflow.functions.encode import event_json, random_key

__all__ = [
    "event_json",
    "event_time",
    "floor_div",
    "minute_of_hour",
    "parse_payload",
    "payload_text",
    "random_key",
    "second_of_minute",
]
