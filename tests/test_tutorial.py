import datetime as dt
from collections import Counter, defaultdict

import brute
from helpers import as_bag, load_rows, product_names, spark_bag

from clickflow.plans import tutorial

TEN = dt.timedelta(minutes=10)


def prepared_with_batches(tables, seconds):
    d = brute.decode(load_rows(tables, "messages"))
    bo, slots = brute.batches(d, seconds)
    rows, batch_of = [], []
    for r, b in zip(d, bo):
        p = brute.prepare([r])
        if p:
            rows.append(p[0])
            batch_of.append(b)
    return rows, batch_of, slots


def test_filter_and_enrich(spark, tables):
    rows = brute.prepare(brute.decode(load_rows(tables, "messages")))
    key = lambda r: (r["user_id"], r["product_id"], r["action"], r["event_timestamp"], r["minute"], r["second"])
    assert spark_bag(tutorial.filter_action_query(spark, tables)) == as_bag(key(r) for r in rows if r["action"] == "VIEW")
    names = product_names(tables)
    assert spark_bag(tutorial.enrich_left_query(spark, tables)) == as_bag(key(r) + (names.get(r["product_id"]),) for r in rows)
    assert spark_bag(tutorial.enrich_inner_query(spark, tables)) == as_bag(
        key(r) + (names[r["product_id"]],) for r in rows if r["product_id"] in names)
    odd = lambda p: f"Product {p}" if p is not None and p % 2 == 1 and 1 <= p <= 99 else None
    assert spark_bag(tutorial.enrich_partial_dimension_query(spark, tables)) == as_bag(
        key(r) + (odd(r["product_id"]),) for r in rows)


def sliding_windows(t):
    us = brute.micros(t)
    five = 5 * 60 * 1_000_000
    start = us - us % five
    return [brute.EPOCH + dt.timedelta(microseconds=s) for s in (start - five, start)]


def test_top_sliding_windows(spark, tables):
    rows = brute.prepare(brute.decode(load_rows(tables, "messages")))
    c = Counter()
    for r in rows:
        if r["event_timestamp"] is not None:
            for ws in sliding_windows(r["event_timestamp"]):
                c[(r["product_id"], r["action"], ws)] += 1
    big = 2**62
    order = sorted(c.items(), key=lambda kv: (-kv[1], -(kv[0][0] if kv[0][0] is not None else -big),
                                              (kv[0][1] is None, kv[0][1] or ""), kv[0][2]))
    want = [(i + 1, p, a, ws, ws + TEN, n) for i, ((p, a, ws), n) in enumerate(order[:20])]
    got = [tuple(r) for r in tutorial.top_sliding_windows(spark, tables).orderBy("rank").collect()]
    assert [g[-1] for g in got] == [w[-1] for w in want]
    assert as_bag(got) == as_bag(want)


def test_minute_counts_update(spark, tables):
    rows, bo, _ = prepared_with_batches(tables, 10)
    per = Counter((r["minute"], b) for r, b in zip(rows, bo))
    run = defaultdict(int)
    want = []
    for (m, b), n in sorted(per.items(), key=lambda kv: kv[0][1]):
        run[m] += n
        want.append((b, m, run[m]))
    assert spark_bag(tutorial.minute_counts_update(spark, tables)) == as_bag(want)


def test_batch_row_counts(spark, tables):
    d = brute.decode(load_rows(tables, "messages"))
    bo, slots = brute.batches(d, 15)
    rows = Counter(b for r, b in zip(d, bo) if brute.prepare([r]))
    want = [(b, brute.EPOCH + dt.timedelta(seconds=15 * s), rows[b]) for b, s in enumerate(slots)]
    assert spark_bag(tutorial.batch_row_counts(spark, tables)) == as_bag(want)


def test_first_seen_actions(spark, tables):
    rows, bo, _ = prepared_with_batches(tables, 10)
    first = {}
    for r, b in zip(rows, bo):
        if r["action"] not in first or b < first[r["action"]]:
            first[r["action"]] = b
    got = tutorial.first_seen_actions(spark, tables).collect()
    assert {r["action"]: r["batch_id"] for r in got} == first
    candidates = {(r["action"], b, r["user_id"], r["product_id"], r["event_timestamp"], r["minute"], r["second"])
                  for r, b in zip(rows, bo)}
    for g in got:
        assert tuple(brute.naive_utc(v) if isinstance(v, dt.datetime) else v for v in g) in candidates


def test_watermark_counts(spark, tables):
    rows, bo, slots = prepared_with_batches(tables, 10)
    th = brute.thresholds(rows, bo, len(slots), 300)
    c = Counter()
    for r, b in zip(rows, bo):
        t = r["event_timestamp"]
        if t is None:
            continue
        ws = brute.window_start(t)
        if th[b] is not None and brute.micros(ws + TEN) <= th[b]:
            continue
        c[(r["product_id"], r["action"], ws)] += 1
    want = [(p, a, ws, ws + TEN, n) for (p, a, ws), n in c.items()]
    assert spark_bag(tutorial.watermark_counts(spark, tables)) == as_bag(want)


def test_sliding_top_per_batch(spark, tables):
    rows, bo, _ = prepared_with_batches(tables, 10)
    new = Counter()
    for r, b in zip(rows, bo):
        if r["event_timestamp"] is not None:
            for ws in sliding_windows(r["event_timestamp"]):
                new[((r["product_id"], r["action"], ws), b)] += 1
    run = defaultdict(int)
    per_batch = defaultdict(list)
    for (k, b), n in sorted(new.items(), key=lambda kv: kv[0][1]):
        run[k] += n
        per_batch[b].append((k, run[k]))
    big = 2**62
    want = []
    for b, lst in per_batch.items():
        lst.sort(key=lambda kv: (-kv[1], -(kv[0][0] if kv[0][0] is not None else -big),
                                 (kv[0][1] is None, kv[0][1] or ""), kv[0][2]))
        for i, ((p, a, ws), n) in enumerate(lst[:20]):
            want.append((b, i + 1, p, a, ws, ws + TEN, n))
    assert spark_bag(tutorial.sliding_top_per_batch(spark, tables)) == as_bag(want)
