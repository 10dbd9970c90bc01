from collections import Counter

import brute
from helpers import as_bag, load_rows, spark_bag

from clickflow.functions.payload import ISO_TIME_PATTERN
from clickflow.operators import events as E
from clickflow.plans import topic, tutorial


def test_decode_matches_brute_force(spark, tables):
    got = spark_bag(topic.decode_messages_query(spark, tables))
    want = as_bag(
        (d["topic"], d["partition"], d["offset"], d["timestamp"], d["user_id"], d["product_id"],
         d["action"], d["event_timestamp"])
        for d in brute.decode(load_rows(tables, "messages"))
    )
    assert got == want


def test_quarantine_reasons(spark, tables):
    got = spark_bag(topic.quarantine_bad_messages(spark, tables))
    want = Counter()
    for d in brute.decode(load_rows(tables, "messages")):
        v = d["value"]
        if v is None or len(v) == 0:
            reason = "empty"
        elif not d["is_object"]:
            reason = "malformed"
        elif d["user_id"] is None or d["product_id"] is None or d["action"] is None:
            reason = "field"
        elif d["event_timestamp"] is None:
            reason = "time"
        else:
            continue
        payload = None if v is None else bytes(v).decode("utf-8", "replace")
        want[(d["topic"], d["partition"], d["offset"], d["timestamp"], reason, payload)] += 1
    assert got == want


def test_quarantine_split_is_complete(spark, tables):
    messages = spark.read.parquet(f"{tables}/messages.parquet")
    complete, rejected = E.split_quarantine(messages)
    assert complete.count() + rejected.count() == messages.count()
    assert complete.where("user_id is null or product_id is null or action is null "
                          "or event_timestamp is null").count() == 0


def test_each_payload_is_parsed_once_to_sort_out_bad_ones(spark, tables, tmp_path):
    messages = spark.read.parquet(f"{tables}/messages.parquet")
    _, rejected = E.split_quarantine(messages)
    plan = rejected._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 4  # both ways to quote, typed and as any object
    clean = str(tmp_path / "clean")
    topic.quarantine_bad_messages(spark, tables, clean)
    assert spark_bag(spark.read.parquet(clean)) == spark_bag(E.decode_messages(messages).dropna(subset=E.EVENT_FIELDS))


def test_prepare_events(spark, tables):
    got = spark_bag(tutorial.prepare_events_query(spark, tables))
    want = as_bag(
        (d["user_id"], d["product_id"], d["action"], d["event_timestamp"], d["minute"], d["second"])
        for d in brute.prepare(brute.decode(load_rows(tables, "messages")))
    )
    assert got == want


def test_exclude_user_keeps_time_text(spark, tables):
    got = spark_bag(tutorial.exclude_user_query(spark, tables))
    want = as_bag(
        (d["user_id"], d["product_id"], d["action"], d["raw_time"])
        for d in brute.decode(load_rows(tables, "messages"))
        if d["user_id"] is not None and d["user_id"] != 1
    )
    assert got == want


def test_payload_edge_cases(spark):
    # Made-up payloads covering the quoting, typing and time rules.
    cases = [
        ("{'user_id': 1, 'product_id': 2, 'action': 'view', 'event_timestamp': '2024-01-01T00:00:07.979575'}",
         (1, 2, "view", "2024-01-01 00:00:07.979575")),
        ('{"user_id": 2, "product_id": 3, "action": " View", "event_timestamp": "2024-01-01 00:00:07", "z": 1}',
         (2, 3, " View", "2024-01-01 00:00:07")),
        ('{"user_id": "7", "product_id": 3000000000, "action": "x", "event_timestamp": "2024-01-01T01:00:00+01:00"}',
         (None, None, "x", "2024-01-01 00:00:00")),
        ('{"user_id": 4, "product_id": 5.0, "event_timestamp": "2024-01-01T00:00:00Z"}',
         (4, None, None, "2024-01-01 00:00:00")),
        ("{'user_id': None, 'action': 'n'}", (None, None, None, None)),
        ("junk", (None, None, None, None)),
        ("[]", (None, None, None, None)),
        ('{"user_id": 1} trailing', (None, None, None, None)),
        ('{"user_id": 1}{"user_id": 2}', (None, None, None, None)),
        ('{"user_id": 1}] junk }', (None, None, None, None)),
        ('{"user_id": 1},{}', (None, None, None, None)),
        ('{"user_id": NaN, "action": "x"}', (None, None, None, None)),
        ('{"user_id": 1, "action": 5}', (1, None, None, None)),
        ('{"user_id": 1, "action": true}', (1, None, None, None)),
        ('{"user_id": 1, "action": {"a": 1}}', (1, None, None, None)),
        ('{"user_id": 1, "action": "5"}', (1, None, "5", None)),
        ('{"user_id": 1, "event_timestamp": "2024-01-01T00:00:00\\n"}', (1, None, None, None)),
        ('{"user_id": 9, "event_timestamp": "2024-01-01"}', (9, None, None, None)),
        ('{"user_id": 9, "event_timestamp": "nope"}', (9, None, None, None)),
        ('{"user_id": 9, "event_timestamp": "2024/01/01 00:00:00"}', (9, None, None, None)),
        ("", (None, None, None, None)),
        (None, (None, None, None, None)),
    ]
    df = spark.createDataFrame(
        [(None if v is None else bytearray(v.encode()), "t", 0, i) for i, (v, _) in enumerate(cases)],
        "value binary, topic string, partition int, offset bigint",
    ).withColumn("timestamp", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    rows = {r["offset"]: r for r in E.decode_messages(df).collect()}
    for i, (_, want) in enumerate(cases):
        r = rows[i]
        ts = None if r["event_timestamp"] is None else str(r["event_timestamp"])
        assert (r["user_id"], r["product_id"], r["action"], ts) == want, cases[i][0]


def test_a_filter_on_the_time_does_not_work_it_out_again(spark, capsys):
    messages = spark.range(1).selectExpr("cast(cast(id AS STRING) AS BINARY) AS value")
    E.decode_messages(messages, keep=[]).where("event_timestamp IS NULL OR second(event_timestamp) = 1").explain()
    assert capsys.readouterr().out.count(ISO_TIME_PATTERN) == 1
