"""Streams over archives of many files: their order, and rows that the watermark drops early on."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickflow.schemas import MESSAGE_DDL
from clickflow.session import settings_of
from clickflow.sources.topic import file_topic_stream, new_files_only
from clickflow.streaming import backlog
from clickflow.streaming.progress import progress_table

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def write_files(folder, column, minutes):
    """One file with one time for each number of minutes, written a second apart."""
    os.makedirs(folder)
    for i, minute in enumerate(minutes):
        path = os.path.join(folder, f"{i:04}.parquet")
        times = pa.array([START + dt.timedelta(minutes=minute)], pa.timestamp("us", tz="UTC"))
        pq.write_table(pa.table({column: times}), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return str(folder)


def test_an_ordered_archive_is_read_as_it_lies(spark, tmp_path, monkeypatch):
    write_files(tmp_path / "messages.parquet", "timestamp", range(300))
    monkeypatch.setattr(backlog, "in_time_order", lambda *_: pytest.fail("copied"))
    assert backlog.archived_topic(spark, str(tmp_path)).isStreaming


def test_a_file_written_late_breaks_the_order(spark, tmp_path):
    for name, minutes, ordered in (("a", [0, 1, 1, 2], True), ("b", [0, 2, 1, 3], False)):
        assert backlog.is_in_time_order(spark.read.parquet(write_files(tmp_path / name, "timestamp", minutes))) == ordered


@pytest.mark.parametrize("stop_after", [None, 5])
def test_a_row_dropped_long_ago_fails_the_stream(spark, tmp_path, stop_after):
    """The session keeps two progress reports only; the drop is in the fourth micro-batch of nine."""
    for name, minutes, whole in (("late", [0, 60, 120, 1, 180, 240, 300, 360, 420], False), ("timely", range(9), True)):
        folder = write_files(tmp_path / name, "event_timestamp", minutes)
        events = spark.readStream.schema("event_timestamp TIMESTAMP").option("maxFilesPerTrigger", 1).parquet(folder)
        plan = events.withWatermark("event_timestamp", "5 minutes").dropDuplicates(["event_timestamp"])
        with settings_of(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
            if whole:
                assert backlog.caught_up(plan, name, show=None, stop_after=stop_after).count() == 9
            else:
                with pytest.raises(RuntimeError, match="dropped 1 rows"):
                    backlog.caught_up(plan, name, show=None, stop_after=stop_after)


def test_every_report_is_stored(spark, tmp_path):
    folder = write_files(tmp_path / "files", "event_timestamp", range(5))
    events = spark.readStream.schema("event_timestamp TIMESTAMP").option("maxFilesPerTrigger", 1).parquet(folder)
    with progress_table(spark, str(tmp_path / "reports")) as progress:
        query = events.writeStream.format("noop").trigger(availableNow=True).start()
        query.awaitTermination(300)
        reports = progress.reports(query).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["input_rows"], r["dropped_rows"]) for r in reports] == [(i, 1, 0) for i in range(5)]


def test_a_stream_from_the_latest_file(spark, tmp_path):
    """Files present at the first start are left out, also after a restart."""
    folder, present = tmp_path / "topic", str(tmp_path / "present")
    write_files(folder, "timestamp", range(3))
    for added in (1, 2):
        messages = file_topic_stream(spark, str(folder))
        plan = new_files_only(spark, messages, str(folder), present)
        write_files(tmp_path / f"more-{added}", "timestamp", [100 * added])
        os.replace(tmp_path / f"more-{added}" / "0000.parquet", folder / f"new-{added}.parquet")
        query = plan.select("timestamp").writeStream.format("parquet").option("path", str(tmp_path / "out")).option(
            "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
        query.awaitTermination(300)
        assert spark.read.parquet(str(tmp_path / "out")).count() == added


def test_a_topic_is_decoded_into_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(backlog, "EVENTS_PER_FILE", 2)
    value = "{'user_id': 7, 'product_id': 8, 'action': 'view', 'event_timestamp': '2024-01-01T00:00:00'}"
    row = f"(NULL, CAST(\"{value}\" AS BINARY), 'clicks', 0, 1L, timestamp'2024-01-01 00:00:01', 1)"
    messages = spark.sql(f"SELECT * FROM VALUES {', '.join([row] * 5)}").toDF(*[c.split()[0] for c in MESSAGE_DDL.split(", ")])
    messages.coalesce(1).write.parquet(str(tmp_path / "messages.parquet"))
    events = backlog.decoded_topic(backlog.archived_topic(spark, str(tmp_path)))
    query = events.selectExpr("*", "_metadata.file_path AS file").writeStream.format("parquet").option(
        "path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination(300)
    found = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r["count"] for r in found.groupBy("file").count().collect()) == [1, 2, 2]
    assert [tuple(r) for r in found.select("user_id", "product_id", "action").collect()] == [(7, 8, "view")] * 5


def test_many_window_counts_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(backlog, "WINDOWS_PER_TASK", 10)
    assert backlog.dealt_by(spark.range(200), ["id"]).rdd.getNumPartitions() == 20
    assert backlog.dealt_by(spark.range(20), ["id"]).rdd.getNumPartitions() == 8
