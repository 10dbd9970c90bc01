"""Periodic runs against a search of every period."""

import random

import numpy as np

from clickflow.llm import periodic
from llm.corpora import no_docs, odd_docs


def runs_of(words):
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        i = period
        while i < n:
            if words[i] != words[i - period]:
                i += 1
                continue
            start = i - period
            while i < n and words[i] == words[i - period]:
                i += 1
            if i - start >= max(24, 3 * period):
                found.setdefault((start, i - start), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw, letters, size):
    """Random words in which units of many lengths repeat, whole and cut short."""
    words = []
    while len(words) < size:
        unit = draw.choices(range(letters), k=draw.randint(1, draw.choice([3, 9, 20, 60])))
        words += (unit * 6)[: draw.randint(1, 6 * len(unit))]
        words += draw.choices(range(9), k=draw.randint(0, 4) if draw.random() < 0.3 else 0)
    return words


def test_runs_as_by_hand():
    draw, found = random.Random(7), 0
    for i in range(1500):
        words = repetitive(draw, 1 + i % 5, draw.choice([10, 24, 80, 400]))
        want = runs_of(words)
        found += len(want)
        assert periodic.find_runs(np.array(words)) == want
    assert found > 1000


def test_words_made_of_few_or_nested_repeats():
    last, fibonacci = [0], [0, 1]
    while len(fibonacci) < 1500:
        last, fibonacci = fibonacci, fibonacci + last
    for words in (fibonacci, [1] * 1500, [0, 0, 1] * 500, [], [1] * 23, [1] * 24):
        assert periodic.find_runs(np.array(words, "int64")) == runs_of(words)


def test_odd_rows(spark):
    docs = odd_docs(spark)
    for row in docs.select("text", periodic.periodic_runs(docs["text"]).alias("found")).collect():
        words = (row["text"] or "").encode().split()
        short = words if len(words) < 6000 else words[:0]
        runs = [tuple(run) for run in row["found"]["runs"]]
        assert runs == runs_of(short) or len(words) >= 6000
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["found"]["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    report = periodic.run_report(docs)
    assert report.count() == docs.count() and report.where("n_runs > 0").count() > 0
    assert periodic.run_report(no_docs(spark)).count() == 0


def test_the_most_repeated_run_comes_first(spark):
    unit = " ".join("abcdefghij")
    text = " ".join([unit] * 4 + ["-"] + ["x"] * 30 + ["-"] + ["y"] * 30)
    row = periodic.run_report(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 41, 30, 1, 30_000)
