"""Smaller live jobs: the event-table append, the continuous trigger and publishing."""

import json
import os
import tempfile

from helpers import spark_bag
from pyspark.sql import functions as F

from clickflow.operators.tables import history
from clickflow.plans import topic, tutorial
from clickflow.sources.topic import file_topic_stream
from clickflow.session import settings_of
from clickflow.streaming import jobs, sinks
from test_stream_equivalence import write_topic


def test_event_log_job_appends_each_batch_once(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    write_topic(folder)
    log, ck = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="ck-")
    for _ in range(2):  # the second run restarts on the checkpoint and finds nothing new
        jobs.drain(jobs.event_log_job(file_topic_stream(spark, folder, 1), log, ck, 41, "available_now"), 600)
    table = sinks.read_versions(spark, log)
    versions = [r["version"] for r in history(table).collect()]
    assert sorted(versions) == [42, 43, 44, 45]
    assert table.count() == spark.read.parquet(folder).count()
    # A replayed batch replaces what it had written, be it all or a part.
    rows = [tuple(r) for r in table.drop("committed_at").collect()]
    again = spark.createDataFrame(table.where("version = 42").drop("version", "committed_at").collect(),
                                  table.drop("version", "committed_at").schema)
    sinks.version_append(log, 41)(again, 0)
    assert sorted(map(str, rows)) == sorted(str(tuple(r)) for r in sinks.read_versions(spark, log).drop("committed_at").collect())


def test_half_written_batch_is_superseded(spark):
    """A commit cut short leaves some of a batch's rows, or an empty folder; the replay is read whole."""
    log = tempfile.mkdtemp(prefix="log-")
    rows = spark.range(10).selectExpr("cast(id AS int) AS user_id", "1 AS product_id", "'' AS action",
                                      "timestamp'2024-01-01' AS event_timestamp", "0 AS minute", "0 AS second")
    sinks.version_append(log, 4)(rows.limit(3), 0)
    sinks.version_append(log, 4)(rows, 0)
    assert sorted(r.user_id for r in sinks.read_versions(spark, log).collect()) == list(range(10))


def test_change_log_keeps_one_row_per_key_with_an_empty_action(spark):
    log = tempfile.mkdtemp(prefix="log-")
    sink = sinks.upsert_change_log(log)
    for batch in range(3):
        sink(spark.sql(f"""SELECT 1 AS user_id, 2 AS product_id, 'n' AS product_name, '' AS action,
            timestamp'2024-01-01' AS window_start, timestamp'2024-01-02' AS window_end, {batch + 1}L AS count"""), batch)
    assert [(r.action, r["count"]) for r in sinks.read_upserted(spark, log).collect()] == [("", 3)]


def test_starting_the_job_leaves_the_session_settings(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    write_topic(folder)
    keys = ("spark.sql.streaming.stateStore.providerClass", "spark.sql.streaming.noDataMicroBatches.enabled")
    before = [spark.conf.get(k) for k in keys]
    products = spark.createDataFrame([(1, "a")], "product_id bigint, product_name string")
    query = jobs.activity_job(file_topic_stream(spark, folder, 1), products, lambda df, i: df.write.format("noop").mode("append").save(),
                              tempfile.mkdtemp(prefix="ck-"), "available_now", show=False)
    assert [spark.conf.get(k) for k in keys] == before
    jobs.drain(query)


def test_stopped_and_resumed_counts_equal_an_uninterrupted_run(spark, tables):
    folder = tempfile.mkdtemp(prefix="topic-") + "/files"
    spark.read.parquet(f"{tables}/messages.parquet").repartitionByRange(6, "timestamp").write.parquet(folder)
    resumed = tutorial.resumed_row_counts(spark, file_topic_stream(spark, folder, 1), 3)
    assert spark_bag(resumed) == spark_bag(tutorial.batch_row_counts(spark, tables, 10))


def test_continuous_trigger_runs_a_map_only_stream(spark):
    # Each continuous task holds a core for as long as the query runs, so the
    # source gets one partition and leaves the other cores to the checks.
    stream = spark.readStream.format("rate").option("rowsPerSecond", 20).option("numPartitions", 1).load()
    # Made-up click events, numbered by product.
    payload = F.format_string('{"user_id": 7, "product_id": %d, "action": "view"}', F.col("value"))
    mapped = jobs.map_only_stream(stream.select(payload.cast("binary").alias("value")))
    q = jobs.memory_sink(mapped, "continuous_rows", "append", "continuous:1 second")
    try:
        import time

        deadline = time.time() + 60
        while time.time() < deadline and spark.table("continuous_rows").count() < 10:
            time.sleep(1)
    finally:
        q.stop()
    rows = spark.table("continuous_rows").collect()
    assert len(rows) >= 10
    assert {(r["user_id"], r["action"]) for r in rows} == {(7, "VIEW")}
    assert len({r["product_id"] for r in rows}) == len(rows)


def test_publish_to_files_round_trips(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="pub-"), "messages")
    published = topic.publish_events(spark, tables)
    sinks.publish_to_files(published, out)
    back = spark.read.schema("key STRING, value STRING").json(out)
    assert back.count() == published.count()
    sample = back.limit(5).collect()
    assert all(isinstance(json.loads(r["value"]), dict) for r in sample)


def test_print_sorted_prints_busiest_first(spark, capsys):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 7)], "product_id INT, count BIGINT")
    sinks.print_sorted([F.col("count").desc()])(df, 4)
    out = capsys.readouterr().out
    assert "Batch: 4" in out and out.index("9") < out.index("7") < out.index("5")


def test_window_report_job_prints_and_stores_changes(spark, capsys):
    folder = tempfile.mkdtemp(prefix="topic-")
    write_topic(folder)
    out = tempfile.mkdtemp(prefix="report-")
    counts = jobs.watermark_counts_stream(jobs.prepared_stream(file_topic_stream(spark, folder, 1)))
    q = jobs.window_report_job(counts, sinks.replay_safe_parquet(out), tempfile.mkdtemp(prefix="ck-"),
                               "available_now")
    jobs.drain(q, 600)
    assert "Batch: 0" in capsys.readouterr().out
    stored = sinks.latest_writes(spark.read.parquet(out))
    assert stored.select("batch_id").distinct().count() >= 1


def test_a_large_batch_stays_spread_over_tasks(spark, tmp_path):
    log = str(tmp_path / "log")
    sinks.replay_safe_parquet(log)(spark.range(0, 8000, 1, 4), 0)
    # As for a log that is too large to be broadcast.
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        rows = sinks.latest_writes(spark.read.parquet(log))
        assert sorted(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()) == [2000] * 4


def test_only_views_and_purchases_reach_the_dedup_state(spark, capsys):
    events = spark.readStream.format("rate").load().selectExpr(
        "int(value) AS user_id", "int(value) AS product_id", "string(value) AS action", "timestamp AS event_timestamp"
    )
    jobs.view_purchase_pairs(events).explain()
    sides = capsys.readouterr().out.split("StreamingDeduplicate [")[1:]
    assert len(sides) == 2
    assert all(f"= {action})" in side for action, side in zip(("purchase", "view"), sides))


def test_events_on_time_are_counted_with_one_state(spark, tmp_path):
    """Repeats count once, within a micro-batch and across them, as they do with a dedup of their own."""
    minutes = [[1, 1, 2, 11], [1, 3, None, 11]]
    for i, batch in enumerate(minutes):
        times = ", ".join("(NULL)" if m is None else f"(timestamp'2024-01-01 00:{m:02}:00')" for m in batch)
        rows = spark.sql(f"SELECT 7 AS user_id, 8 AS product_id, 'view' AS action, t AS event_timestamp FROM VALUES {times} AS v(t)")
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "events"))
    spark.sql("SELECT 8L AS product_id, 'lamp' AS product_name").write.parquet(str(tmp_path / "products"))
    products = spark.read.parquet(str(tmp_path / "products"))
    found = {}
    for counts in (jobs.on_time_counts, jobs.named_counts):
        events = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "events"))
        log = str(tmp_path / counts.__name__)
        query = jobs.drain(jobs.upsert_job(counts(events, products), sinks.upsert_change_log(log), f"{log}-checkpoint", "available_now", False))
        found[counts] = len(query.lastProgress["stateOperators"]), spark_bag(sinks.read_upserted(spark, log))
    assert found[jobs.on_time_counts][0] == 1
    assert found[jobs.on_time_counts][1] == found[jobs.named_counts][1]
    assert sorted(row[-1] for row in found[jobs.on_time_counts][1]) == [1, 3]
