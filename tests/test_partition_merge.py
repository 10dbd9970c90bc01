"""Upserts into the named activity table against a plain upsert of lists."""

import datetime as dt

from helpers import as_bag, spark_bag

from clickflow.operators import live_table
from clickflow.schemas import ACTIVITY_DDL

START = dt.datetime(2024, 1, 1)


def row(user, action, count, day=0):
    start = START + dt.timedelta(days=day)
    return user, 1, f"Product {count}", action, start, start + dt.timedelta(minutes=10), count


def frame(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY_DDL)


def upserted(table, batch):
    """``table`` after each key without nulls took its new count, and all other new rows came in."""
    key = lambda r: (r[0], r[1], r[3], r[4])
    counts = {key(r): r[6] for r in batch if None not in key(r)}
    stored = {key(r) for r in table}
    return [(*r[:6], counts.get(key(r), r[6])) for r in table] + [
        r for r in batch if None in key(r) or key(r) not in stored]


BATCHES = [
    [row(1, "view", 1), row(1, "", 2), row(2, "it's", 3), row(2, "view", 4, day=1), row(None, "view", 1)],
    [row(1, "view", 5), row(3, "view", 6), row(None, "view", 2), row(1, None, 7)],
    [row(1, "", 8), row(1, "_null", 9), row(1, "_", 1), row(1, "a/b=c %", 2), row(1, None, 7)],
    [],
    [row(2, "view", 10, day=1), row(1, "_null", 3)],
]


def test_every_version_as_by_hand(spark):
    live_table.create_live_table(spark, "merged")
    table, states = [], []
    for batch in BATCHES:
        live_table.merge_into_live(frame(spark, batch), "merged")
        table = upserted(table, batch)
        assert spark_bag(spark.table("merged")) == as_bag(table)
        states += [table] if batch else []
    for version, state in enumerate(states):
        assert spark_bag(live_table.read_live_version(spark, "merged", version)) == as_bag(state)
    for version in (1, 1, 3):
        live_table.restore_live_version(spark, "merged", version)
        assert spark_bag(spark.table("merged")) == as_bag(states[version])
    live_table.merge_into_live(frame(spark, BATCHES[1]), "merged")
    assert spark_bag(spark.table("merged")) == as_bag(upserted(states[3], BATCHES[1]))


def test_a_batch_leaves_other_partitions_alone(spark):
    rows = [row(user, action, 1, day) for user in range(3) for action in ("view", "purchase") for day in range(3)]
    live_table.create_live_table(spark, "untouched", frame(spark, rows))
    files = lambda where: set(spark.table("untouched_partitions").where(where).inputFiles())
    before, changed = files("true"), files("day = '2024-01-02' AND action = 'view'")
    live_table.merge_into_live(frame(spark, [row(1, "view", 5, day=1)]), "untouched")
    assert changed and files("true") & before == before - changed
    assert spark.table("untouched").where("count = 5").count() == 1


def test_a_filter_on_the_action_reads_its_partitions_only(spark):
    live_table.create_live_table(spark, "pruned", frame(spark, [row(1, "view", 1), row(1, "purchase", 1)]))
    plan = spark.table("pruned").where("action = 'view'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_a_table_takes_the_place_of_an_earlier_one(spark):
    for count in (1, 2):
        live_table.create_live_table(spark, "replaced", frame(spark, [row(1, "view", count)]))
    assert spark_bag(spark.table("replaced")) == as_bag([row(1, "view", 2)])
