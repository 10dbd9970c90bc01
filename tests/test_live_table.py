import datetime as dt

import brute
from helpers import as_bag, load_rows, norm, product_names, spark_bag

from clickflow.operators.live_table import create_live_table, merge_into_live
from clickflow.operators.tables import undercounted
from clickflow.plans import activity
from clickflow.schemas import ACTIVITY_COLUMNS, ACTIVITY_DDL


def key(row):
    return row[0], row[1], row[3], row[4]


def live_rows(tables):
    return brute.fold(brute.activity_changes(brute.decode(load_rows(tables, "messages")), product_names(tables)))


def test_live_activity_table(spark, tables):
    """Stored keys take the job's count, others stay, and what matches nothing is added."""
    old = [tuple(norm(r[c]) for c in ACTIVITY_COLUMNS) for r in load_rows(tables, "activity_counts")]
    new = live_rows(tables)
    counts = {key(r): r[6] for r in new if None not in key(r)}
    known = set(map(key, old))
    want = [(*r[:6], counts.get(key(r), r[6])) for r in old] + [r for r in new if None in key(r) or key(r) not in known]
    activity.live_activity_table(spark, tables, "live_test")
    assert spark_bag(spark.sql("SELECT * FROM live_test")) == as_bag(want)


def test_repair_late_counts(spark, tables):
    live = {key(r): r[6] for r in live_rows(tables)}
    full = [tuple(r) for r in activity.activity_batch(spark, tables).collect()]
    want = [(*r, live.get(key(r), 0)) for r in full if None not in key(r) and r[6] > live.get(key(r), 0)]
    assert want
    assert spark_bag(activity.repair_late_counts(spark, tables, "repaired_test")) == as_bag(want)
    repaired = spark.table("repaired_test")
    assert as_bag(tuple(r) for r in repaired.collect() if None not in key(r)) == as_bag(
        r for r in full if None not in key(r))
    assert undercounted(repaired, activity.activity_batch(spark, tables)).count() == 0


def test_merging_again_changes_only_keys_with_nulls(spark):
    start = dt.datetime(2024, 1, 1)
    row = lambda user, action, count: (user, 1, "Product 1", action, start, start + dt.timedelta(minutes=10), count)
    frame = lambda rows: spark.createDataFrame(rows, ACTIVITY_DDL)
    create_live_table(spark, "merged_test", frame([row(1, "", 1), row(1, "", 2), row(2, "view", 1)]))
    for _ in range(2):
        merge_into_live(frame([row(1, "", 5), row(3, "view", 1), row(3, None, 1)]), "merged_test")
    want = [row(1, "", 5)] * 2 + [row(2, "view", 1), row(3, "view", 1)] + [row(3, None, 1)] * 2
    assert spark_bag(spark.table("merged_test")) == as_bag(want)
