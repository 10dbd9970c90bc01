"""The live streaming jobs, run one micro-batch per file, against the batch
replay of the same batches."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import spark_bag

from clickflow.operators.live_table import create_live_table
from clickflow.operators.tables import fold_changes
from clickflow.plans.activity import change_feed_from, compare_restarted_job
from clickflow.sources.dimension import product_dimension
from clickflow.sources.topic import file_topic_stream
from pyspark.sql import functions as F

from clickflow.streaming import jobs, sinks
from clickflow.streaming.sinks import read_upserted, upsert_change_log

D = dt.datetime(2024, 1, 1)
BASE = dt.datetime(2024, 1, 1, 13, 0, 0)

# Made-up click events: (key, event time) per batch, keyed by product id.
# The cases cover a repeat within a batch, the one-batch watermark lag, the
# inclusive boundary and a row that dedup drops while its window is open.
KEYS = {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5, "p": 6, "q": 7, "x": 8, "y": 9, "z": 10}
BATCHES = [
    [("a", "12:01"), ("a", "12:01"), ("a", "12:02"), ("z", "11:31")],
    [("a", "12:03"), ("b", "12:25"), ("y", "11:35")],
    [("a", "12:04"), ("a", "12:02"), ("x", "11:36"), ("p", "11:52:00"), ("q", "11:52:01")],
    [("a", "12:05"), ("c", "12:14"), ("d", "12:15"), ("e", "12:16")],
]


def clock(text):
    parts = [int(x) for x in text.split(":")]
    return D.replace(hour=parts[0], minute=parts[1], second=parts[2] if len(parts) > 2 else 0)


def write_topic(folder):
    """One Parquet file per batch, each in its own 20-second broker slot."""
    offset = 0
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    for b, events in enumerate(BATCHES):
        rows = []
        for i, (k, t) in enumerate(events):
            payload = ("{'user_id': 5, 'product_id': %d, 'action': 'view', 'event_timestamp': '%s'}"
                       % (KEYS[k], clock(t).isoformat()))
            broker = (BASE + dt.timedelta(seconds=20 * b + i)).replace(tzinfo=dt.timezone.utc)
            rows.append({"key": f"k{offset}".encode(), "value": payload.encode(), "topic": "t",
                         "partition": 0, "offset": offset, "timestamp": broker, "timestampType": 1})
            offset += 1
        path = os.path.join(folder, f"batch-{b:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (1_600_000_000 + b, 1_600_000_000 + b))


@pytest.fixture(scope="module")
def topic_folder():
    folder = tempfile.mkdtemp(prefix="topic-")
    write_topic(folder)
    return folder


EXPECTED = {  # key@window start = count, after the last batch
    ("a", "12:00"): 4, ("z", "11:30"): 1, ("b", "12:20"): 1, ("y", "11:30"): 1,
    ("q", "11:50"): 1, ("e", "12:10"): 1,
}


def expected_rows():
    names = {v: f"Product {v}" for v in KEYS.values()}
    out = []
    for (k, w), c in EXPECTED.items():
        ws = clock(w)
        out.append((5, KEYS[k], names[KEYS[k]], "view", ws, ws + dt.timedelta(minutes=10), c))
    return out


def test_live_job_matches_replay_and_edge_cases(spark, topic_folder):
    products = product_dimension(spark, 1, 101, 1)
    table = tempfile.mkdtemp(prefix="activity-")
    q = jobs.activity_job(
        file_topic_stream(spark, topic_folder, 1), products, upsert_change_log(table),
        tempfile.mkdtemp(prefix="ck-"), "available_now", show=False,
    )
    jobs.drain(q, 600)
    live = read_upserted(spark, table)
    replay = fold_changes(change_feed_from(spark.read.parquet(topic_folder), products))
    assert spark_bag(live) == spark_bag(replay)
    assert spark_bag(live) == spark_bag(spark.createDataFrame(expected_rows(), live.schema))


def test_live_change_feed_matches_replay(spark, topic_folder):
    products = product_dimension(spark, 1, 101, 1)
    table = tempfile.mkdtemp(prefix="activity-")
    q = jobs.activity_job(
        file_topic_stream(spark, topic_folder, 1), products, upsert_change_log(table),
        tempfile.mkdtemp(prefix="ck-"), "available_now", show=False,
    )
    jobs.drain(q, 600)
    cols = ["batch_id", "user_id", "product_id", "product_name", "action", "window_start", "window_end", "count"]
    live = spark.read.parquet(table).select(*cols)
    replay = change_feed_from(spark.read.parquet(topic_folder), products).select(*cols)
    assert spark_bag(live) == spark_bag(replay)


def test_live_job_keeps_a_named_table_current(spark, topic_folder):
    """After every batch, a plain read by name has one row, with the latest count, per key."""
    products = product_dimension(spark, 1, 101, 1)
    create_live_table(spark, "live_job_test")
    merge = sinks.merge_into_table("live_job_test")
    seen = []

    def merge_and_read(df, batch_id):
        merge(df, batch_id)
        seen.append(spark.table("live_job_test").where("product_id = 1 AND window_start = '2024-01-01 12:00:00'")
                    .select("count").collect())

    jobs.drain(jobs.activity_job(file_topic_stream(spark, topic_folder, 1), products, merge_and_read,
                                 tempfile.mkdtemp(prefix="ck-"), "available_now", show=False), 600)
    assert [[r["count"] for r in rows] for rows in seen] == [[2], [3], [4], [4]]
    live = spark.table("live_job_test")
    assert spark_bag(live) == spark_bag(spark.createDataFrame(expected_rows(), live.schema))


def test_stopped_and_uninterrupted_runs_agree(spark, topic_folder):
    products = product_dimension(spark, 1, 101, 1)
    got = compare_restarted_job(file_topic_stream(spark, topic_folder, 1), products, stop_after=2).collect()
    changes = change_feed_from(spark.read.parquet(topic_folder), products).groupBy("batch_id").agg(
        F.count("*").alias("rows"), F.sum("count").alias("counts")).collect()
    want = {r["batch_id"]: (r["rows"], r["counts"]) for r in changes}
    assert sorted(r["batch_id"] for r in got) == [0, 1, 2, 3]
    for r in got:
        assert (r["rows"], r["counts"]) == (r["resumed_rows"], r["resumed_counts"]) == want.get(r["batch_id"], (0, 0))
        assert r["differing"] == 0


def test_restart_resumes_without_loss(spark, topic_folder):
    """Stop after two batches, restart on the same checkpoint: same table."""
    products = product_dimension(spark, 1, 101, 1)
    partial = tempfile.mkdtemp(prefix="topic-part-")
    files = sorted(os.listdir(topic_folder))
    for f in files[:2]:
        src, dst = os.path.join(topic_folder, f), os.path.join(partial, f)
        with open(src, "rb") as a, open(dst, "wb") as b:
            b.write(a.read())
        st = os.stat(src)
        os.utime(dst, (st.st_mtime, st.st_mtime))
    table, ck = tempfile.mkdtemp(prefix="activity-"), tempfile.mkdtemp(prefix="ck-")
    jobs.drain(jobs.activity_job(file_topic_stream(spark, partial, 1), products, upsert_change_log(table),
                                 ck, "available_now", show=False), 600)
    for f in files[2:]:
        src, dst = os.path.join(topic_folder, f), os.path.join(partial, f)
        with open(src, "rb") as a, open(dst, "wb") as b:
            b.write(a.read())
        st = os.stat(src)
        os.utime(dst, (st.st_mtime, st.st_mtime))
    jobs.drain(jobs.activity_job(file_topic_stream(spark, partial, 1), products, upsert_change_log(table),
                                 ck, "available_now", show=False), 600)
    live = read_upserted(spark, table)
    assert spark_bag(live) == spark_bag(spark.createDataFrame(expected_rows(), live.schema))


def test_watermark_counts_stream_matches_replay(spark, topic_folder):
    from clickflow.plans.tutorial import watermark_counts_from

    out = tempfile.mkdtemp(prefix="wm-")
    plan = jobs.watermark_counts_stream(jobs.prepared_stream(file_topic_stream(spark, topic_folder, 1)))
    fn = sinks.with_report(lambda df: df, sinks.append_parquet(out), show=False)
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    jobs.run_batches(plan, fn, tempfile.mkdtemp(prefix="ck-"), "available_now", "update", 600)
    keys = ["product_id", "action", "window_start"]
    live = spark.read.parquet(out).groupBy(*keys).agg(
        F.max_by(F.struct("window_end", "count"), "batch_id").alias("v")).select(*keys, "v.*")
    replay = watermark_counts_from(spark.read.parquet(topic_folder), trigger_seconds=20)
    assert spark_bag(live) == spark_bag(replay)


def test_late_drops_match_stream_progress(spark, topic_folder):
    from clickflow.plans.topic import late_drop_counts_from

    products = product_dimension(spark, 1, 101, 1)
    q = jobs.activity_job(file_topic_stream(spark, topic_folder, 1), products,
                          upsert_change_log(tempfile.mkdtemp(prefix="a-")), tempfile.mkdtemp(prefix="ck-"),
                          "available_now", show=False)
    jobs.drain(q, 600)
    live = {p["batchId"]: sum(op["numRowsDroppedByWatermark"] for op in p["stateOperators"])
            for p in q.recentProgress}
    replay = {r["batch_id"]: r["dropped"] for r in late_drop_counts_from(spark.read.parquet(topic_folder)).collect()}
    assert live == replay


def test_view_purchase_stream_emits_admitted_pairs(spark):
    from clickflow.plans.topic import view_to_purchase_from

    # Made-up views and purchases of one user, some pairs within ten minutes.
    folder = tempfile.mkdtemp(prefix="vp-")
    events = [
        [("view", "12:00"), ("view", "12:05"), ("purchase", "12:09")],
        [("purchase", "12:16"), ("view", "12:20")],
        [("purchase", "12:31"), ("view", "12:40"), ("purchase", "12:40")],
    ]
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    offset = 0
    for b, batch in enumerate(events):
        rows = []
        for i, (action, t) in enumerate(batch):
            payload = '{"user_id": 3, "product_id": 9, "action": "%s", "event_timestamp": "%s"}' % (
                action, clock(t).isoformat())
            rows.append({"key": b"k", "value": payload.encode(), "topic": "t", "partition": 0, "offset": offset,
                         "timestamp": (BASE + dt.timedelta(seconds=20 * b + i)).replace(tzinfo=dt.timezone.utc),
                         "timestampType": 1})
            offset += 1
        path = os.path.join(folder, f"b{b}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (1_600_000_000 + b, 1_600_000_000 + b))
    out = tempfile.mkdtemp(prefix="pairs-")
    q = jobs.file_sink(jobs.view_purchase_stream(file_topic_stream(spark, folder, 1)), out,
                       tempfile.mkdtemp(prefix="ck-"), "available_now")
    jobs.drain(q, 600)
    live = spark_bag(spark.read.parquet(out))
    replay = spark_bag(view_to_purchase_from(spark.read.parquet(folder)))
    assert live == replay
    assert len(replay) == 3  # (12:00, 12:09), (12:05, 12:09), (12:40, 12:40)
