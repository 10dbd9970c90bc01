"""The activity table put back to an earlier moment, and the account of each batch's messages."""

import datetime as dt
from collections import Counter

import brute
import pytest
from helpers import as_bag, load_rows, norm, product_names, spark_bag

from clickflow.operators.live_table import create_live_table, last_version, read_live_version, replace_live
from clickflow.plans import activity
from clickflow.schemas import ACTIVITY_COLUMNS, ACTIVITY_DDL

SLOT = 20_000_000


def key(row):
    return row[0], row[1], row[3], row[4]


def at_slot(decoded, share):
    """The end of a slot by when about ``share`` of the messages had come."""
    times = sorted(brute.micros(d["timestamp"]) for d in decoded)
    return (times[int(share * (len(times) - 1))] // SLOT + 1) * SLOT


@pytest.mark.parametrize("share", [None, 0.4])
def test_restored_table_ignores_later_batches(spark, tables, share):
    decoded = brute.decode(load_rows(tables, "messages"))
    end = at_slot(decoded, share) if share else 0
    batch_of, slots = brute.batches(decoded, 20)
    merged = sum((slot + 1) * SLOT <= end for slot in slots)
    new = brute.fold([c for c in brute.activity_changes(decoded, product_names(tables)) if c[0] < merged])
    old = [tuple(norm(r[c]) for c in ACTIVITY_COLUMNS) for r in load_rows(tables, "activity_counts")]
    counts = {key(r): r[6] for r in new if None not in key(r)}
    known = set(map(key, old))
    want = [(*r[:6], counts.get(key(r), r[6])) for r in old] + [r for r in new if None in key(r) or key(r) not in known]
    moment = str(brute.EPOCH + dt.timedelta(microseconds=end))
    assert spark_bag(activity.restore_activity_table(spark, tables, moment, "restored_test")) == as_bag(want)


def test_replacing_all_rows_keeps_earlier_versions(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, 1, None, action, start, start, i) for i, action in enumerate(["view", "", None])]
    create_live_table(spark, "replaced_test", spark.createDataFrame(rows, ACTIVITY_DDL))
    first = last_version(spark, "replaced_test")
    for left in (rows[1:], rows[:1], [], rows):
        replace_live(spark.createDataFrame(left, ACTIVITY_DDL), "replaced_test")
        assert spark_bag(spark.table("replaced_test")) == as_bag(left)
        assert spark_bag(read_live_version(spark, "replaced_test", first)) == as_bag(rows)


def test_every_message_is_accounted_for(spark, tables):
    decoded = brute.decode(load_rows(tables, "messages"))
    batch_of, slots = brute.batches(decoded, 20)
    late_us = brute.thresholds(decoded, batch_of, len(slots), 600)
    seen, found = set(), Counter()
    for batch, event in sorted(zip(batch_of, decoded), key=lambda pair: pair[0]):
        fields = tuple(event[c] for c in ("user_id", "product_id", "action", "event_timestamp"))
        if fields[3] is None:
            kind = "undated"
        elif brute.late(fields[3], late_us[batch]):
            kind = "late"
        else:
            kind = "repeated" if fields in seen else "counted"
            seen.add(fields)
        found[batch, kind] += 1
    changed = Counter(c[0] for c in brute.activity_changes(decoded, {}))
    time = lambda us: None if us is None else brute.EPOCH + dt.timedelta(microseconds=us)
    messages = Counter(batch_of)
    want = [
        (b, time(slot * SLOT), time(late_us[b]), messages[b], *(found[b, k] for k in ("undated", "late", "repeated", "counted")),
         changed[b])
        for b, slot in enumerate(slots)
    ]
    assert spark_bag(activity.activity_job_monitor(spark, tables)) == as_bag(want)
