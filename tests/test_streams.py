"""Queries that run a real stream over the archived topic."""

from collections import Counter

import brute
from helpers import as_bag, load_rows, spark_bag

from clickflow.plans import tables as table_plans, topic
from clickflow.schemas import ACTIVITY_COLUMNS

KEY = ("user_id", "product_id", "action", "event_timestamp", "minute", "second")


def prepared_bag(tables):
    return as_bag(tuple(r[k] for k in KEY) for r in brute.prepare(brute.decode(load_rows(tables, "messages"))))


def test_replay_safe_write_does_not_double(spark, tables):
    once = spark_bag(table_plans.replay_safe_write(spark, tables))
    stripped = Counter()
    for k, n in once.items():
        stripped[k[:-1]] += n
    assert stripped == prepared_bag(tables)


def test_partitioned_write_round_trip(spark, tables):
    stored = [tuple(r[c] if not (c == "action" and r[c] == "") else None for c in ACTIVITY_COLUMNS)
              for r in load_rows(tables, "activity_counts")]
    assert spark_bag(table_plans.activity_partitioned_write(spark, tables, name="activity_test")) == as_bag(stored)
    assert spark.sql("SHOW PARTITIONS activity_test").count() >= 1
