"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read back by the next, so a failure costs
one stage at most. ``run`` does so in the folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm import exact, fertility, mixing, packing, simhash
from clickflow.llm.scratch import saved
from clickflow.session import new_location
from clickflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that are short, repetitive or unusual for their language."""
    return fertility.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact.open_index(spark, new_location(spark, "digest-index"))
    return exact.drop_copies(docs, index, "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of under-represented sources; every document stays at least once."""
    rates = mixing.repetition_rates(mixing.source_sizes(docs))
    return mixing.mix(docs, rates, at_least=1).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
