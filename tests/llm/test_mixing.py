import math

import corpora
import pytest
from pyspark.sql import functions as F

from clickflow.llm import mixing


def test_quantile_steps_are_the_poisson_distribution(spark):
    for rate in (0.0, 0.3, 2.5, 40.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate))).first()[0]
        total = 0.0
        for k, step in enumerate(steps):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1.0
            assert step == pytest.approx(total, abs=1e-9)
        assert total == pytest.approx(1.0, abs=1e-9)


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"),
        F.when(F.col("id") % 3 > 0, "large").when(F.col("id") % 2 == 0, "small").alias("source"),
    )
    weights = spark.createDataFrame([("large", 1.0), ("small", 1.0), (None, 2.0), ("absent", 5.0)], "source string, weight double")
    rates = mixing.repetition_rates(mixing.source_sizes(docs), weights, least=0.5)
    mixed = mixing.mix(docs, rates).cache()
    share = {r.source: r["count"] / mixed.count() for r in mixed.groupBy("source").count().collect()}
    assert share == pytest.approx({"large": 0.25, "small": 0.25, None: 0.5}, abs=0.01)
    copies = mixed.where("source = 'large'").groupBy("doc_id").count()
    assert copies.count() / 20_000 == pytest.approx(1 - math.exp(-0.5), abs=0.01)  # Poisson, so many come not at all
    first = [r.doc_id for r in mixed.limit(1000).collect()]
    assert abs(sum(a < b for a, b in zip(first, first[1:])) / 999 - 0.5) < 0.1  # shuffled


def test_every_document_comes_at_least_once_if_asked(spark):
    docs = corpora.odd_docs(spark)
    rates = mixing.repetition_rates(mixing.source_sizes(docs))
    mixed = mixing.mix(docs, rates, at_least=1)
    assert mixed.where("copy = 1").count() == docs.count()
    assert set(mixed.columns) == set(docs.columns)
    nothing = corpora.no_docs(spark)
    assert mixing.mix(nothing, mixing.repetition_rates(mixing.source_sizes(nothing))).count() == 0
