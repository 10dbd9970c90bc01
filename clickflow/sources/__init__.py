"""Sources: stored tables, the click topic and the product dimension."""

from clickflow.sources.tables import read_table, read_table_stream
from clickflow.sources.topic import (
    file_topic_stream,
    kafka_options,
    read_topic,
    read_topic_stream,
)
from clickflow.sources.dimension import product_dimension

__all__ = [
    "file_topic_stream",
    "kafka_options",
    "product_dimension",
    "read_table",
    "read_table_stream",
    "read_topic",
    "read_topic_stream",
]
