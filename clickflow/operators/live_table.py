"""A named activity table whose upserts rewrite only the partitions they touch.

The table is partitioned by action and by the day of the window. A merge writes
the merged partitions to a new folder and then points the catalog at them, so its
cost follows the partitions in the batch, other partitions keep their files, and
no file is ever deleted or changed. Where each partition lay after each merge is
recorded, which makes every earlier version readable and restorable.

For a table ``name`` the catalog holds ``name`` (a view with the columns of the
activity table), ``name_partitions`` (the files) and ``name_versions``. One writer
at a time.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.tables import merge_counts
from clickflow.schemas import ACTIVITY_COLUMNS
from clickflow.session import new_location

FILES_DDL = (
    "user_id INT, product_id INT, product_name STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "count BIGINT, action STRING, day DATE"
)
VERSIONS_DDL = "version BIGINT, merged_at TIMESTAMP, action STRING, day DATE, location STRING"

# Partition values can be neither null nor empty. A null action is stored as
# "_null"; an empty one, or one with a leading underscore, gets an underscore in front.
STORED_ACTION = "CASE WHEN action IS NULL THEN '_null' WHEN action = '' OR action LIKE '\\\\_%' THEN '_' || action ELSE action END"
TRUE_ACTION = "CASE WHEN action = '_null' THEN NULL WHEN action LIKE '\\\\_%' THEN substring(action, 2) ELSE action END"

Partitions = dict[tuple[str, str], str]  # (action, day) and where its files are


def placed(activity: DataFrame) -> DataFrame:
    """Activity rows with the values of their partition. Rows without a window share the day 1970-01-01."""
    day = F.coalesce(F.to_date("window_start"), F.lit("1970-01-01").cast("date"))
    return activity.select(*ACTIVITY_COLUMNS).withColumns({"action": F.expr(STORED_ACTION), "day": day})


def as_received(files: DataFrame) -> DataFrame:
    """Stored rows as the activity table shows them."""
    return files.withColumn("action", F.expr(TRUE_ACTION)).select(*ACTIVITY_COLUMNS)


def partition_spec(action: str, day: str) -> str:
    escaped = action.replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION (action = '{escaped}', day = '{day}')"


def current_partitions(spark: SparkSession, name: str) -> set[tuple[str, str]]:
    """The partitions that the table has, each as ``(action, day)``."""
    listed = spark.sql(f"SHOW PARTITIONS {name}_partitions").collect()
    return {tuple(unquote(part.split("=", 1)[1]) for part in row[0].split("/")) for row in listed}


def point_at(spark: SparkSession, table: str, partitions: Partitions, known: set[tuple[str, str]] = frozenset()) -> None:
    """Let the catalog read each partition from its location; ``known`` ones exist already."""
    new = [f"{partition_spec(*p)} LOCATION '{where}'" for p, where in partitions.items() if p not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    for p in partitions.keys() & known:
        spark.sql(f"ALTER TABLE {table} {partition_spec(*p)} SET LOCATION '{partitions[p]}'")


def create_files_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"CREATE TABLE {table} ({FILES_DDL}) USING PARQUET PARTITIONED BY (action, day) "
              f"LOCATION '{new_location(spark, table)}'")


def create_live_table(spark: SparkSession, name: str, rows: DataFrame | None = None) -> None:
    """Create the activity table ``name``, empty or with ``rows``, in place of any earlier one.

    Only the definitions of an earlier one are dropped; its files stay.
    """
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    for part in ("partitions", "versions"):
        spark.sql(f"DROP TABLE IF EXISTS {name}_{part}")
    create_files_table(spark, f"{name}_partitions")
    spark.sql(f"CREATE TABLE {name}_versions ({VERSIONS_DDL}) USING PARQUET "
              f"LOCATION '{new_location(spark, f'{name}-versions')}'")
    columns = ", ".join(f"{TRUE_ACTION} AS action" if c == "action" else c for c in ACTIVITY_COLUMNS)
    spark.sql(f"CREATE VIEW {name} AS SELECT {columns} FROM {name}_partitions")
    if rows is not None:
        merge_into_live(rows, name, replace=True)


def last_version(spark: SparkSession, name: str) -> int:
    """The number of the latest merge, -1 before the first."""
    return spark.table(f"{name}_versions").agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]


def record(spark: SparkSession, name: str, partitions: Partitions) -> int:
    """Note where partitions lie from now on, under the next version; an empty location is a dropped partition."""
    version = last_version(spark, name) + 1
    rows = [(version, action, day, where) for (action, day), where in partitions.items()]
    noted = spark.createDataFrame(rows, "version BIGINT, action STRING, day STRING, location STRING")
    (noted.select("version", F.current_timestamp().alias("merged_at"), "action", F.col("day").cast("date"), "location")
     .coalesce(1).write.insertInto(f"{name}_versions"))
    return version


def merge_into_live(incoming: DataFrame, name: str, replace: bool = False) -> None:
    """Upsert window counts into the table (see ``merge_counts``), partition by partition.

    With ``replace``, ``incoming`` holds all that the partitions in it shall have.
    Merging the same rows again changes no key without nulls.
    """
    spark = incoming.sparkSession
    new = placed(incoming).persist()
    try:
        # As many rows as partitions.
        touched = [(row[0], str(row[1])) for row in new.select("action", "day").distinct().collect()]
        if not touched:
            return
        known = current_partitions(spark, name)
        numbers = spark.createDataFrame([(*p, i) for i, p in enumerate(touched)], "action STRING, day STRING, part INT")
        numbers = F.broadcast(numbers.withColumn("day", F.col("day").cast("date")))
        if not replace and known.intersection(touched):
            hit = F.lit(False)
            for action, day in known.intersection(touched):
                hit = hit | ((F.col("action") == action) & (F.col("day") == F.lit(day).cast("date")))
            old = as_received(spark.table(f"{name}_partitions").where(hit))
            new_rows = placed(merge_counts(old, as_received(new)))
        else:
            new_rows = new
        location = new_location(spark, f"{name}-merge")
        (new_rows.join(numbers, ["action", "day"]).drop("action", "day").hint("rebalance", "part")
         .write.partitionBy("part").parquet(location))
        partitions = {p: f"{location}/part={i}" for i, p in enumerate(touched)}
        point_at(spark, f"{name}_partitions", partitions, known)
        record(spark, name, partitions)
    finally:
        new.unpersist()


def partitions_at(spark: SparkSession, name: str, version: int) -> Partitions:
    """Where each partition lay after merge ``version``."""
    earlier = spark.table(f"{name}_versions").where(F.col("version") <= version)
    last = earlier.groupBy("action", "day").agg(F.max_by("location", "version").alias("location")).where("location <> ''")
    return {(row["action"], str(row["day"])): row["location"] for row in last.collect()}


def read_live_version(spark: SparkSession, name: str, version: int) -> DataFrame:
    """The table as it was after merge ``version`` (from 0; -1 is the empty table)."""
    table = f"{name}_as_of_{version + 1}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_files_table(spark, table)
    point_at(spark, table, partitions_at(spark, name, version))
    return as_received(spark.table(table))


def drop_others(spark: SparkSession, name: str, kept: set[tuple[str, str]]) -> Partitions:
    """Take all partitions but ``kept`` out of the table; returns them as ``record`` notes them. Their files stay."""
    gone = current_partitions(spark, name) - kept
    for p in gone:
        spark.sql(f"ALTER TABLE {name}_partitions DROP {partition_spec(*p)}")
    return {p: "" for p in gone}


def restore_live_version(spark: SparkSession, name: str, version: int) -> None:
    """Make the table what it was after merge ``version``.

    This is a version of its own, so the undone ones stay readable.
    """
    before = partitions_at(spark, name, version)
    point_at(spark, f"{name}_partitions", before, current_partitions(spark, name))
    record(spark, name, before | drop_others(spark, name, set(before)))


def replace_live(rows: DataFrame, name: str) -> None:
    """Make ``rows`` all that the table holds. Its earlier versions stay readable."""
    spark = rows.sparkSession
    before = last_version(spark, name)
    merge_into_live(rows, name, replace=True)
    new = spark.table(f"{name}_versions").where(F.col("version") > before).select("action", "day").collect()
    gone = drop_others(spark, name, {(row["action"], str(row["day"])) for row in new})
    if gone:
        record(spark, name, gone)
