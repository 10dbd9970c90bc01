"""clickflow: click-event analytics on Spark SQL and Structured Streaming.

Operators are plain ``DataFrame -> DataFrame`` functions that accept batch and
streaming input alike: decode topic messages, drop duplicate and late events,
count activity in event-time windows, enrich from the product catalog, and
keep the results in partitioned, versioned tables.
"""

__version__ = "0.1.0"
