"""The upsert log: snapshots, and the table as it was after each batch."""

import datetime as dt

from helpers import as_bag, spark_bag

from clickflow.schemas import ACTIVITY_DDL
from clickflow.streaming import sinks

START = dt.datetime(2024, 1, 1)


def row(user, count):
    return user, 1, "Product 1", "view", START, START + dt.timedelta(minutes=10), count


BATCHES = [[row(1, 1), row(2, 1), row(None, 1)], [row(1, 2)], [row(3, 1), row(None, 2)], [row(2, 5), row(None, 2)], [row(1, 3)]]


def upserted(batches):
    latest = {r[0]: r for batch in batches for r in batch if r[0]}
    return [*latest.values(), *[r for batch in batches for r in batch if r[0] is None]]


def test_versions_stay_the_same_with_snapshots(spark, tmp_path):
    log = str(tmp_path / "log")
    write = sinks.upsert_change_log(log)
    for i, batch in enumerate(BATCHES):
        write(spark.createDataFrame(batch, ACTIVITY_DDL), i)
        if i in (2, 4):
            assert sinks.snapshot_upserted(spark, log) == i - 1
        assert spark_bag(sinks.read_upserted(spark, log)) == as_bag(upserted(BATCHES[: i + 1]))
    for i in range(len(BATCHES)):
        assert spark_bag(sinks.read_upserted(spark, log, i)) == as_bag(upserted(BATCHES[: i + 1]))
    # The last batch runs again, with other counts.
    write(spark.createDataFrame([row(1, 9)], ACTIVITY_DDL), 4)
    assert spark_bag(sinks.read_upserted(spark, log)) == as_bag(upserted([*BATCHES[:4], [row(1, 9)]]))


def test_a_snapshot_spares_reads_of_older_changes(spark, tmp_path):
    log = str(tmp_path / "log")
    write = sinks.upsert_change_log(log)
    assert [write(spark.createDataFrame([row(1, i)], ACTIVITY_DDL), i) for i in range(12)]
    sinks.snapshot_upserted(spark, log)
    assert sinks.changes_since_snapshot(spark, log, None).count() == 2
