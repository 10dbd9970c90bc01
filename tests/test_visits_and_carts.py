import datetime as dt
import json
from collections import defaultdict

import brute
from helpers import as_bag, load_rows, spark_bag

from clickflow.operators.sessions import user_sessions
from clickflow.plans import topic

HALF_HOUR = dt.timedelta(minutes=30)


def admitted(tables):
    """Distinct events that the live job lets in, and the greatest event time of all."""
    d = brute.decode(load_rows(tables, "messages"))
    batch_of, slots = brute.batches(d, 20)
    marks = brute.thresholds(d, batch_of, len(slots), 600)
    events = {(r["user_id"], r["product_id"], r["action"], r["event_timestamp"])
              for r, b in zip(d, batch_of) if not brute.late(r["event_timestamp"], marks[b])}
    return events, max(r["event_timestamp"] for r in d if r["event_timestamp"] is not None)


def sessions_of(events):
    by_user = defaultdict(list)
    for e in events:
        by_user[e[0]].append(e)
    out = []
    for user, found in by_user.items():
        found.sort(key=lambda e: e[3])
        runs = [[found[0]]]
        for e in found[1:]:
            if e[3] - runs[-1][-1][3] < HALF_HOUR:
                runs[-1].append(e)
            else:
                runs.append([e])
        out += [(user, r[0][3], r[-1][3], len(r), len({e[1] for e in r} - {None}), sum(e[2] == "purchase" for e in r))
                for r in runs]
    return out


def test_user_sessions(spark, tables):
    events = {(r["user_id"], r["product_id"], r["action"], r["event_timestamp"])
              for r in brute.decode(load_rows(tables, "messages"))}
    want = sessions_of(e for e in events if e[0] is not None and e[3] is not None)
    assert spark_bag(topic.user_sessions_query(spark, tables)) == as_bag(want)


def test_session_edges(spark):
    """A pause of exactly the gap splits; a visit may span hours; ties and nulls are harmless."""
    t = dt.datetime(2024, 1, 1, 9, 50)
    minutes = [0, 0, 29, 58, 87, 117, 146.999, 300]
    events = [(7, i if i else None, "purchase" if i == 3 else None, t + dt.timedelta(minutes=m))
              for i, m in enumerate(minutes)]
    ddl = "user_id int, product_id int, action string, event_timestamp timestamp"
    got = user_sessions(spark.createDataFrame(events + [(None, 1, "view", t)], ddl))
    want = sessions_of(events)
    assert len(want) == 3
    assert spark_bag(got) == as_bag(want)
    assert user_sessions(spark.createDataFrame([], ddl)).count() == 0


def test_abandoned_carts(spark, tables):
    events, latest = admitted(tables)
    decided = latest - dt.timedelta(minutes=10)
    bought = defaultdict(list)
    for u, p, a, t in events:
        if a == "purchase" and t is not None:
            bought[(u, p)].append(t)
    left = [(u, p, t) for u, p, a, t in events if a == "add_to_cart" and None not in (u, p, t)
            and not any(t <= b <= t + HALF_HOUR for b in bought[(u, p)])]
    near = dt.timedelta(milliseconds=1)
    got = spark_bag(topic.abandoned_carts(spark, tables))
    assert got.keys() >= {r for r in left if r[2] + HALF_HOUR < decided - near}
    assert got.keys() <= {r for r in left if r[2] + HALF_HOUR <= decided + near}
    assert got and max(got.values()) == 1


def test_clean_topic_holds_each_complete_event_once(spark, tables):
    rows = topic.republish_clean_topic(spark, tables).collect()
    want = {e for e in admitted(tables)[0] if None not in e}
    decoded = [brute.decode_payload(r["value"].encode()) for r in rows]
    assert as_bag((u, p, a, brute.parse_time(t)) for u, p, a, t, _ in decoded) == as_bag(want)
    assert len({r["key"] for r in rows}) == len(rows)
    assert all(list(json.loads(r["value"])) == ["user_id", "product_id", "action", "event_timestamp"] for r in rows)


def test_files_out_of_time_order_lose_no_events(spark, data_dir, monkeypatch):
    """An archive in many files, the latest messages in the oldest file, gives what one file gives."""
    import tempfile

    from clickflow.streaming import backlog

    whole = f"{data_dir}/sf0.001"
    messages = spark.read.parquet(f"{whole}/messages.parquet")
    expected = backlog.distinct_admitted(backlog.archived_topic(spark, whole), 20, "10 minutes").collect()
    shuffled = tempfile.mkdtemp(prefix="topic-shuffled-")
    first, last = messages.selectExpr("min(unix_micros(timestamp))", "max(unix_micros(timestamp))").first()
    part = f"least(5, floor(6 * (unix_micros(timestamp) - {first}) / ({last} - {first})))"
    for i in reversed(range(6)):
        messages.where(f"{part} = {i}").coalesce(1).write.mode("append").parquet(f"{shuffled}/messages.parquet")
    monkeypatch.setattr(backlog, "FILES_PER_BATCH", 1)
    got = backlog.distinct_admitted(backlog.archived_topic(spark, shuffled), 20, "10 minutes").collect()
    assert sorted(map(str, got)) == sorted(map(str, expected))
