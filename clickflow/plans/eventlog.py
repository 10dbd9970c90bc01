"""Queries over the versioned event table: time travel, history, new and
replayed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.key_table import catch_up, create_key_table
from clickflow.operators.tables import (
    count_as_of,
    history,
    read_as_of,
    replayed_versions,
    version_files,
)
from clickflow.schemas import EVENT_LOG_COLUMNS
from clickflow.session import new_location, use_utc
from clickflow.sources.tables import read_table


def event_log_of(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "event_log").select(*EVENT_LOG_COLUMNS)


def read_as_of_query(spark: SparkSession, base_dir: str, version: int = 2) -> DataFrame:
    return read_as_of(event_log_of(spark, base_dir), version)


def count_as_of_query(spark: SparkSession, base_dir: str, version: int = 2) -> DataFrame:
    return count_as_of(event_log_of(spark, base_dir), version)


def table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history(event_log_of(spark, base_dir))


def version_files_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per version of the event table, its files, their size and when they were written."""
    use_utc(spark)
    return version_files(read_table(spark, base_dir, "event_log"))


def new_keys_per_batch(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """User, product and action keys at the first version of the event table that holds them.

    They are kept in the key table ``name``. If it exists, only versions that it
    does not know yet are read.
    """
    name = name or f"event_keys_{new_location(spark, 'k').rsplit('-', 1)[1]}"
    if not spark.catalog.tableExists(name):
        create_key_table(spark, name, "version BIGINT, user_id INT, product_id INT, action STRING")
    keys = ["user_id", "product_id", "action"]
    catch_up(event_log_of(spark, base_dir), name, keys)
    return spark.table(name).select("version", *keys)


def replayed_versions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return replayed_versions(event_log_of(spark, base_dir))


# DuckDB statements of the same answers, over a view named event_log.
ROWS_AS_OF_VERSION_2_SQL = "SELECT * FROM event_log WHERE version <= 2"
COUNT_AS_OF_VERSION_2_SQL = "SELECT count(*) AS count FROM event_log WHERE version <= 2"
VERSION_HISTORY_SQL = (
    "SELECT version, min(committed_at) AS committed_at, count(*) AS rows "
    "FROM event_log GROUP BY version ORDER BY version DESC"
)
FIRST_VERSION_OF_EACH_KEY_SQL = (
    "SELECT min(version) AS version, user_id, product_id, action "
    "FROM event_log GROUP BY user_id, product_id, action"
)
REPLAYED_VERSIONS_SQL = """
WITH pairs AS (
  SELECT version, user_id, product_id, action, event_timestamp, minute, second, count(*) AS mult
  FROM event_log GROUP BY ALL),
sizes AS (SELECT version, count(*) AS pairs, sum(mult) AS rows FROM pairs GROUP BY version),
matched AS (
  SELECT a.version, count(*) AS matched FROM pairs a JOIN pairs b
    ON b.version = a.version - 1 AND a.mult = b.mult
   AND a.user_id IS NOT DISTINCT FROM b.user_id AND a.product_id IS NOT DISTINCT FROM b.product_id
   AND a.action IS NOT DISTINCT FROM b.action AND a.event_timestamp IS NOT DISTINCT FROM b.event_timestamp
   AND a.minute IS NOT DISTINCT FROM b.minute AND a.second IS NOT DISTINCT FROM b.second
  GROUP BY a.version)
SELECT s.version, s.rows FROM sizes s JOIN matched m USING (version)
JOIN sizes p ON p.version = s.version - 1
WHERE m.matched = s.pairs AND p.pairs = s.pairs
"""
ALL_EVENT_LOG_ROWS_SQL = "SELECT * FROM event_log"
ROWS_PER_ACTION_SQL = "SELECT action, count(*) AS count FROM event_log GROUP BY action"
