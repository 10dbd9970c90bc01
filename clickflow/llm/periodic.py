"""Periodic runs of words: stretches where the same few words repeat over and over.

Every completed block of 2^k words gets a catcher, which waits for the block to
come again 2^k to 2^(k+1) words later: a square, the sign of a run with that
period. Each appended word completes one suffix per block length, and that suffix
is compared with the one catcher whose distance it has. The comparisons of all
words of a text are made together, one block length after another, on hashes of
the suffixes. A square that lies in a known run belongs to it; any other is
extended word by word to the run that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.workers import ship_package

# A run has this many words at least, and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# The shortest blocks; a run of LEAST_WORDS holds a whole one, however the blocks lie in it.
SHORTEST_BLOCK = 8

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(word, len(numbers)) for word in words], "int64")


def same_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the first elements are equal; looks ahead in steps that double."""
    done, step = 0, 64
    while done < len(a):
        differing = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(differing):
            return done + int(differing[0])
        done, step = done + step, step * 2
    return len(a)


def squares(hashes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """``(first word of the block, distance)`` of every suffix that its catcher finds equal, nearest first.

    ``hashes`` has the hash of ``block`` words from each position. Distances run
    from ``block`` to twice that, for the shortest blocks from 1.
    """
    rows = np.zeros((len(hashes) // block + 2, block), hashes.dtype)
    rows.ravel()[: len(hashes)] = hashes
    found, column = np.nonzero(rows[1:] == rows[:-1, :1])
    first, distance = found * block, column + block
    if block == SHORTEST_BLOCK:
        near, column = np.nonzero(rows[:, 1:] == rows[:, :1])
        first, distance = np.append(first, near * block), np.append(distance, column + 1)
    inside = first + distance < len(hashes)
    first, distance = first[inside], distance[inside]
    order = np.lexsort((first, distance))
    return first[order], distance[order]


def find_runs(numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period.

    A run is a longest possible stretch in which words ``period`` apart are
    equal, with the smallest such period, and at least ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` periods.
    """
    n = len(numbers)
    runs: list[tuple[int, int, int]] = []
    reach = np.zeros(n + 1, "int64")  # how far the runs reach that have started at each word
    with np.errstate(over="ignore"):
        hashes, block = numbers.astype("uint64") * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), 1
        while n >= LEAST_WORDS and block * LEAST_PERIODS <= max(n, LEAST_WORDS):
            if block >= SHORTEST_BLOCK:
                first, distance = squares(hashes, block)
                while len(first):
                    # What lies in a run with a smaller period repeats only that one.
                    new = reach[first] < first + distance + block
                    first, distance = first[new], distance[new]
                    if not len(first):
                        break
                    period = int(distance[0])
                    at = first[: np.searchsorted(distance, period, "right")]
                    first, distance = first[len(at) :], distance[len(at) :]
                    end = 0
                    for i in at.tolist():
                        if i + period < end:
                            continue
                        behind = same_until(numbers[i + period :], numbers[i : n - period])
                        ahead = same_until(numbers[:i][::-1], numbers[: i + period][::-1][: i])
                        start, end = i - ahead, i + period + behind
                        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                            runs.append((start, end - start, period))
                            reach[start] = max(reach[start], end)
                    reach = np.maximum.accumulate(reach)
            hashes = (hashes[:-block] ^ (hashes[:-block] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[block:]
            block *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run repeats: all of it after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


def periodic_runs(text: Column) -> Column:
    """A struct of a text's periodic ``runs`` and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space and numbered from 0; in the
    collapsed text they are joined by single spaces. A null or empty text has no
    runs and collapses to the empty text.
    """
    ship_package()

    @F.pandas_udf(RUNS)
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found, collapsed = [], []
            for text in texts:
                words = text.split()
                runs = find_runs(word_numbers(words)) if len(words) >= LEAST_WORDS else []
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                collapsed.append(b" ".join(collapse(words, runs)).decode("utf-8", "replace"))
            yield pd.DataFrame({"runs": found, "collapsed": collapsed})

    return of_texts(F.coalesce(text, F.lit("")).cast("binary"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: its runs in figures, and digests of the runs and the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length over period) describe the run that repeats most often, of equal ones
    the first, then the one with the smaller period; without runs they are null.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Lengths over periods compare exactly as cross products.
    most = F.reduce(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
