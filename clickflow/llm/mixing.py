"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate that brings its share of the text to its
target weight. A document's number of copies is the Poisson quantile, with that
rate as its mean, of a uniform number hashed from its doc_id and a seed: the
same documents are repeated whenever and wherever the job runs. Copies are
exploded and dealt over the cluster in a random order that is hashed as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.joins import size_checked_broadcast
from clickflow.llm.scratch import saved
from clickflow.sources.tables import read_table

# Sources are weighted by their share of the text to this power: below 1, small
# sources gain against large ones.
TEMPERATURE = 0.7


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``: 53 of the hash's bits."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... for a mean of ``rate``, up to a negligible tail."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(
            log_p.alias("log_p"),
            F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log_p))).alias("steps"),
        )

    grown = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])
    return F.when(rate > 0, grown).otherwise(F.array(F.lit(1.0)))


def source_sizes(docs: DataFrame) -> DataFrame:
    """``(source, size)``: bytes of text per source, one more for each document."""
    return docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size")
    )


def repetition_rates(sizes: DataFrame, weights: DataFrame | None = None, least: float = 1.0) -> DataFrame:
    """``(source, rate)`` that bring sources of ``sizes`` to ``weights(source, weight)``.

    Weights are relative. By default each source weighs its size to the power
    ``TEMPERATURE``. The source that is largest against its weight is repeated
    ``least`` times on average, the others more. A source with no weight, or one
    that is not positive, has rate 0 and is left out of the mix.
    """
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(TEMPERATURE)))
    else:
        weighed = sizes.join(
            weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight")),
            F.col("source").eqNullSafe(F.col("named")), "left",
        )
    weighed = saved(
        weighed.select("source", F.when(F.col("weight") > 0, F.col("weight") / F.col("size")).alias("lift")), "rates"
    )
    lowest = weighed.agg(F.min("lift")).first()[0] or 1.0
    return weighed.select("source", F.coalesce(F.col("lift") * (least / lowest), F.lit(0.0)).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 7, at_least: int = 0) -> DataFrame:
    """``docs`` repeated at the ``rates(source, rate)`` of their sources, in a random order.

    Adds ``copy``, from 1. Every document of a source comes ``at_least`` times
    for sure and the rest of its rate by chance, so the mean is the rate as long
    as that is not lower. A null source is a source of its own; one that
    ``rates`` lacks is left out. Rows that repeat a doc_id are repeated alike,
    and so are rows without one. A column ``copy`` of ``docs`` is replaced.
    """
    chance = F.greatest(F.col("rate") - at_least, F.lit(0.0))
    steps = rates.select(
        F.col("source").alias("_source"),
        F.when(F.col("rate") > 0, F.lit(at_least)).otherwise(F.lit(0)).alias("_sure"),
        poisson_steps(chance).alias("_steps"),
    )
    drawn = uniform(F.lit(seed), F.col("doc_id"))
    copies = F.col("_sure") + F.size(F.filter("_steps", lambda step: step <= drawn))
    kept = [c for c in docs.columns if c != "copy"]
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("copy"))
    return (
        docs.join(size_checked_broadcast(steps), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*kept, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
        .repartition(place)
        .sortWithinPartitions(place)
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in training order."""
    docs = read_table(spark, base_dir, "documents")
    return mix(docs, repetition_rates(source_sizes(docs)))
