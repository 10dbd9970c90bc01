"""Declared schemas of the click data; nothing is inferred at read time."""

from __future__ import annotations

# Payload of one click event as the producers send it.
CLICK_EVENT_DDL = "user_id INT, product_id INT, action STRING, event_timestamp STRING"

# Payload of the newer producer, which adds two fields.
CLICK_EVENT_V2_DDL = CLICK_EVENT_DDL + ", session_id STRING, app_version STRING"

# A message as the topic's consumer receives it.
MESSAGE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

PREPARED_COLUMNS = ["user_id", "product_id", "action", "event_timestamp", "minute", "second"]

# The stored activity table: counts per user, product, action and window.
ACTIVITY_DDL = (
    "user_id INT, product_id INT, product_name STRING, action STRING, "
    "window_start TIMESTAMP, window_end TIMESTAMP, count BIGINT"
)
ACTIVITY_COLUMNS = [
    "user_id", "product_id", "product_name", "action", "window_start", "window_end", "count",
]
ACTIVITY_KEY = ["user_id", "product_id", "action", "window_start"]

# The versioned table of prepared events, one version per appended batch.
EVENT_LOG_DDL = (
    "version BIGINT, committed_at TIMESTAMP, user_id INT, product_id INT, action STRING, "
    "event_timestamp TIMESTAMP, minute INT, second INT"
)
EVENT_LOG_COLUMNS = [
    "version", "committed_at", "user_id", "product_id", "action", "event_timestamp",
    "minute", "second",
]
