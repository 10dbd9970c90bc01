import datetime as dt
import json
import re
from collections import Counter, defaultdict

import brute
from helpers import as_bag, load_rows, product_names, spark_bag

from clickflow.operators.events import decode_messages
from clickflow.plans import topic

TEN = dt.timedelta(minutes=10)


def decoded(tables):
    return brute.decode(load_rows(tables, "messages"))


def test_duplicate_deliveries(spark, tables):
    groups = defaultdict(list)
    for m in load_rows(tables, "messages"):
        if m["key"] is not None:
            groups[m["key"]].append(m)
    want = []
    for k, ms in groups.items():
        if len(ms) >= 2:
            ts = [brute.naive_utc(m["timestamp"]) for m in ms]
            want.append((k.decode("utf-8", "replace"), len(ms), len({m["value"] for m in ms}), min(ts), max(ts)))
    assert spark_bag(topic.duplicate_deliveries_query(spark, tables)) == as_bag(want)


def test_unmatched_products(spark, tables):
    names = product_names(tables)
    groups = defaultdict(list)
    for d in decoded(tables):
        if d["product_id"] is not None and d["product_id"] not in names:
            groups[d["product_id"]].append(d)
    want = [(p, len(ds), len({d["user_id"] for d in ds if d["user_id"] is not None}),
             min(d["timestamp"] for d in ds), max(d["timestamp"] for d in ds)) for p, ds in groups.items()]
    assert spark_bag(topic.unmatched_products_query(spark, tables)) == as_bag(want)


def test_publish_round_trip(spark, tables):
    out = topic.publish_events(spark, tables)
    rows = out.collect()
    source = {(d["partition"], d["offset"]): d for d in decoded(tables)}
    assert len(rows) == sum(1 for d in source.values() if d["event_timestamp"] is not None)
    assert len({r["key"] for r in rows}) == len(rows)
    uuid = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
    for r in rows:
        assert uuid.fullmatch(r["key"])
        obj = json.loads(r["value"])
        d = source[(r["source_partition"], r["source_offset"])]
        assert list(obj) == [k for k in ("user_id", "product_id", "action", "event_timestamp") if d[k] is not None]
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}", obj["event_timestamp"])
        assert " " not in r["value"].replace(obj.get("action") or "", "")
    # Decoding the published value gives back the decoded fields.
    again = decode_messages(out.selectExpr("cast(value as binary) value", "'t' topic",
                                           "source_partition partition", "source_offset offset",
                                           "current_timestamp() timestamp"))
    got = Counter((r["partition"], r["offset"], r["user_id"], r["product_id"], r["action"],
                   r["event_timestamp"]) for r in again.collect())
    want = Counter((p, o, d["user_id"], d["product_id"], d["action"], d["event_timestamp"])
                   for (p, o), d in source.items() if d["event_timestamp"] is not None)
    assert got == want


def distinct_timed(tables):
    return {(d["user_id"], d["product_id"], d["action"], d["event_timestamp"])
            for d in decoded(tables) if d["event_timestamp"] is not None}


def test_product_window_funnel(spark, tables):
    c = defaultdict(lambda: [0, 0, 0, 0])
    for u, p, a, t in distinct_timed(tables):
        if p is None:
            continue
        idx = {"view": 0, "add_to_cart": 1, "purchase": 2}.get(a, 3)
        c[(p, brute.window_start(t))][idx] += 1
    want = [(p, ws, ws + TEN, *v) for (p, ws), v in c.items()]
    assert spark_bag(topic.product_window_funnel_query(spark, tables)) == as_bag(want)


def test_window_value_stats(spark, tables):
    g = defaultdict(list)
    for u, p, a, t in distinct_timed(tables):
        g[(p, a, brute.window_start(t))].append((u, t))
    want = [(p, a, ws, ws + TEN, len(v), len({u for u, _ in v if u is not None}),
             min(t for _, t in v), max(t for _, t in v)) for (p, a, ws), v in g.items()]
    assert spark_bag(topic.window_value_stats_query(spark, tables)) == as_bag(want)


def test_view_to_purchase(spark, tables):
    d = decoded(tables)
    bo, slots = brute.batches(d, 20)
    th = brute.thresholds(d, bo, len(slots), 600)
    ev = {(r["user_id"], r["product_id"], r["action"], r["event_timestamp"])
          for r, b in zip(d, bo) if not brute.late(r["event_timestamp"], th[b])}
    views = defaultdict(list)
    for u, p, a, t in ev:
        if a == "view" and None not in (u, p, t):
            views[(u, p)].append(t)
    want = [(u, p, v, t) for u, p, a, t in ev if a == "purchase" and None not in (u, p, t)
            for v in views[(u, p)] if v <= t <= v + TEN]
    assert spark_bag(topic.view_to_purchase(spark, tables)) == as_bag(want)


def test_late_event_audit(spark, tables):
    d = decoded(tables)
    bo, slots = brute.batches(d, 20)
    th = brute.thresholds(d, bo, len(slots), 600)
    g = defaultdict(list)
    for r, b in zip(d, bo):
        t = r["event_timestamp"]
        if brute.late(t, th[b]):
            g[(r["product_id"], brute.window_start(t))].append(
                ((th[b] - brute.micros(t)) / 1e6, (brute.micros(r["timestamp"]) - brute.micros(t)) / 1e6))
    want = [(p, ws, ws + TEN, len(v), max(a for a, _ in v), max(b for _, b in v)) for (p, ws), v in g.items()]
    got = [tuple(r) for r in topic.late_event_audit(spark, tables).collect()]
    assert len(got) == len(want)
    assert as_bag(g[:4] for g in got) == as_bag(w[:4] for w in want)
    wmap = {w[:2]: w for w in want}
    for r in got:
        assert abs(r[4] - wmap[r[:2]][4]) < 1e-6 and abs(r[5] - wmap[r[:2]][5]) < 1e-6
