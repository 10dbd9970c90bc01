"""Every progress report of a stream, kept in a table.

Spark keeps the last 100 reports of a query only. A listener hears of all of
them, so that rows dropped in an early micro-batch of many are not missed.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from clickflow.session import new_location

REPORT_DDL = "run_id STRING, batch_id BIGINT, started_at STRING, input_rows BIGINT, dropped_rows BIGINT, watermark STRING"
# Reports held in memory before they are written.
REPORTS_PER_WRITE = 1000


class ProgressTable(StreamingQueryListener):
    """Stores the reports of all queries of a session while it listens."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.rows: list[tuple] = []
        self.ended: dict[str, threading.Event] = {}

    def of(self, run_id: str) -> threading.Event:
        return self.ended.setdefault(run_id, threading.Event())

    def onQueryStarted(self, event) -> None:
        self.of(str(event.runId))

    def onQueryProgress(self, event) -> None:
        report = event.progress
        dropped = sum(state.numRowsDroppedByWatermark for state in report.stateOperators)
        self.rows.append((str(report.runId), report.batchId, report.timestamp, report.numInputRows, dropped,
                          dict(report.eventTime).get("watermark")))
        if len(self.rows) >= REPORTS_PER_WRITE:
            self.write()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.of(str(event.runId)).set()

    def write(self) -> None:
        rows, self.rows = self.rows, []
        self.spark.createDataFrame(rows, REPORT_DDL).coalesce(1).write.mode("append").parquet(self.location)

    def reports(self, query: StreamingQuery, timeout: float = 600) -> DataFrame:
        """All reports of a query that has ended; waits for those still under way."""
        if not self.of(str(query.runId)).wait(timeout):
            raise TimeoutError(f"no word of the end of stream {query.runId} in {timeout} s")
        self.write()
        return self.spark.read.schema(REPORT_DDL).parquet(self.location).where(f"run_id = '{query.runId}'")


@contextmanager
def progress_table(spark: SparkSession, location: str | None = None) -> Iterator[ProgressTable]:
    """Listens to the streams started inside the block and stores their reports at ``location``."""
    table = ProgressTable(spark, location or new_location(spark, "stream-progress"))
    spark.streams.addListener(table)
    try:
        yield table
    finally:
        spark.streams.removeListener(table)
