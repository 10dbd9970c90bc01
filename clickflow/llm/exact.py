"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. New
documents are reduced to one row per digest, and a sort-merge anti-join, which
reads the index in place without a shuffle, tells which digests it lacks; those
are appended as one batch. An index row carries its batch, so a batch's result
can be computed again after it was appended, and a batch that is appended twice
changes nothing.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.scratch import saved
from clickflow.session import new_location
from clickflow.sources.tables import read_table

# Texts are equal when they are identical after lower-casing A-Z only. In DuckDB,
# translate() does the same.
EXACT_COPIES_SQL = f"""
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'))
         AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text with A-Z lower-cased; a null text counts as empty."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """The catalog name of the digest index stored under ``path``, created if it is new.

    ``buckets`` (default: the session's shuffle partitions) is fixed when an
    index is created; open it with the same number later.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def unseen(spark: SparkSession, groups: DataFrame, index: str, batch: str | None = None) -> DataFrame:
    """The rows of ``groups``, one per ``digest``, that the index lacks, rows of ``batch`` aside."""
    rows = spark.table(index)
    if batch is not None:
        rows = rows.where(F.col("batch") != batch)
    return groups.hint("merge").join(rows.select("digest"), "digest", "left_anti")


def append(spark: SparkSession, groups: DataFrame, index: str, batch: str) -> None:
    """Add those rows of ``groups(digest, keep_id)`` to the index whose digest it lacks."""
    details = spark.sql(f"DESCRIBE EXTENDED {index}")
    buckets = int(details.where("col_name = 'Num Buckets'").first()["data_type"])
    (
        unseen(spark, groups, index)
        .select("digest", F.col("keep_id").cast("bigint"), F.lit(batch).alias("batch"))
        .repartition(buckets, "digest")
        .write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest")
        .saveAsTable(index)
    )


def mark_copies(docs: DataFrame, index: str, batch: str) -> DataFrame:
    """Each row's ``(doc_id, keep_id, group_size, kept, digest)``, and the batch's new digests indexed.

    Of equal texts within the batch the row with the largest doc_id stays,
    unless an earlier batch brought the text: then that one's doc_id is
    ``keep_id`` and none of the batch stays. ``group_size`` counts the batch's
    rows. Rows that repeat a doc_id and text are flagged alike; a null doc_id
    stays only where its whole group has none.
    """
    spark = docs.sparkSession
    digests = saved(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    groups = saved(
        digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    append(spark, groups, index, batch)
    indexed = spark.table(index).select("digest", F.col("keep_id").alias("indexed_id"), "batch")
    stays = groups.hint("merge").join(indexed, "digest").select(
        "digest", F.col("indexed_id").alias("keep_id"), "group_size", (F.col("batch") == batch).alias("new")
    )
    # Both sides are shuffled here, so that adaptive execution can split the
    # partition of a text that a large part of the rows repeats.
    return digests.join(saved(stays, "stays"), "digest").select(
        "doc_id", "keep_id", "group_size",
        (F.col("new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest",
    )


def drop_copies(docs: DataFrame, index: str, batch: str) -> DataFrame:
    """One whole row of ``docs`` for each text that no earlier batch indexed; its digests are appended.

    Of equal texts the row with the largest doc_id stays; rows that repeat a
    doc_id and text count as copies too, so exactly one row is left per text.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    best = docs.groupBy(text_digest(F.col("text")).alias("digest")).agg(
        F.max_by(row, F.struct(F.col("doc_id"))).alias("row"), F.max("doc_id").alias("keep_id")
    )
    # Written before the anti-join, which Spark would else move below the
    # aggregate: all copies of a text would then go to one task.
    texts = saved(best, "texts")
    append(spark, texts.select("digest", "keep_id"), index, batch)
    return unseen(spark, texts, index, batch).select("row.*")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, through an index of this run's own."""
    docs = read_table(spark, base_dir, "documents")
    found = mark_copies(docs, open_index(spark, new_location(spark, "digest-index")), "documents")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
