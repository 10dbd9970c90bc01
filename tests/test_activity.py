import datetime as dt
from collections import Counter, defaultdict

import brute
from helpers import as_bag, load_rows, product_names, spark_bag

from clickflow.plans import activity, topic
from clickflow.sources.tables import read_table
from clickflow.streaming.backlog import archived_topic


def decoded(tables):
    return brute.decode(load_rows(tables, "messages"))


def batch_counts(tables):
    names = product_names(tables)
    distinct = {(d["user_id"], d["product_id"], d["action"], d["event_timestamp"])
                for d in decoded(tables) if d["event_timestamp"] is not None}
    c = Counter((u, p, a, brute.window_start(t)) for u, p, a, t in distinct)
    return [(u, p, names.get(p), a, ws, ws + dt.timedelta(minutes=10), n) for (u, p, a, ws), n in c.items()]


def test_activity_batch(spark, tables):
    assert spark_bag(activity.activity_batch(spark, tables)) == as_bag(batch_counts(tables))


def test_change_feed_and_stream(spark, tables):
    changes = brute.activity_changes(decoded(tables), product_names(tables))
    assert spark_bag(activity.activity_change_feed(spark, tables)) == as_bag(changes)
    assert spark_bag(activity.activity_stream(spark, tables)) == as_bag(brute.fold(changes))


def test_job_started_from_the_latest_offset(spark, tables):
    """Only messages after the start count; batches and watermark begin with them."""
    d = decoded(tables)
    times = sorted(r["timestamp"] for r in d)
    started = times[len(times) // 2]
    changes = brute.activity_changes([r for r in d if r["timestamp"] > started], product_names(tables))
    got = activity.activity_from_latest(archived_topic(spark, tables), read_table(spark, tables, "products"), started)
    assert changes and spark_bag(got) == as_bag(brute.fold(changes))


def test_busiest_groups(spark, tables):
    rows = [r for r in batch_counts(tables) if r[0] is not None and r[0] != 1]
    best = defaultdict(int)
    for r in rows:
        best[r[4]] = max(best[r[4]], r[6])
    want = [r for r in rows if r[6] == best[r[4]]]
    assert spark_bag(activity.busiest_groups_per_window(spark, tables)) == as_bag(want)


def test_ranking_and_lookup(spark, tables):
    stored = [tuple(r.values()) for r in load_rows(tables, "activity_counts")]
    ranked = activity.activity_ranking(spark, tables).collect()
    assert as_bag(tuple(r) for r in ranked) == as_bag(r for r in stored if r[0] is not None and r[0] != 1)
    counts = [r["count"] for r in ranked]
    assert counts == sorted(counts, reverse=True)
    hits = activity.activity_lookup(spark, tables).collect()
    assert as_bag(tuple(r) for r in hits) == as_bag(
        r for r in stored if r[0] == 18 and r[1] == 44 and r[3] == "view")


def test_late_drop_counts(spark, tables):
    d = decoded(tables)
    bo, slots = brute.batches(d, 20)
    th = brute.thresholds(d, bo, len(slots), 600)
    msgs, dropped = Counter(bo), Counter(b for r, b in zip(d, bo) if brute.late(r["event_timestamp"], th[b]))
    want = [(b, brute.EPOCH + dt.timedelta(seconds=20 * s), msgs[b], dropped[b]) for b, s in enumerate(slots)]
    got = activity_late = topic.late_drop_counts(spark, tables)
    assert spark_bag(got) == as_bag(want)
    assert all(r["dropped"] == 0 for r in activity_late.where("batch_id < 2").collect())


def test_dedup_events(spark, tables):
    d = decoded(tables)
    bo, slots = brute.batches(d, 20)
    th = brute.thresholds(d, bo, len(slots), 600)
    want = {(r["user_id"], r["product_id"], r["action"], r["event_timestamp"])
            for r, b in zip(d, bo) if not brute.late(r["event_timestamp"], th[b])}
    assert spark_bag(topic.dedup_events(spark, tables)) == as_bag(want)


def test_upsert_law(spark, tables):
    target = load_rows(tables, "activity_counts")
    merged = activity.upserted_activity(spark, tables)
    incoming = batch_counts(tables)
    inc = {(r[0], r[1], r[3], r[4]): r for r in incoming if None not in (r[0], r[1], r[3], r[4])}
    want = []
    matched = set()
    for t in target:
        k = (t["user_id"], t["product_id"], t["action"], t["window_start"])
        k = tuple(brute.naive_utc(v) if isinstance(v, dt.datetime) else v for v in k)
        row = list(t.values())
        if k in inc:
            row[6] = inc[k][6]
            matched.add(k)
        want.append(tuple(row))
    for r in incoming:
        k = (r[0], r[1], r[3], r[4])
        if k not in matched:
            want.append(r)
    assert spark_bag(merged) == as_bag(want)
