"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes, bit by bit, the majority over the XXH64
hashes of its word shingles. Two fingerprints that differ in at most
``max_distance`` bits differ in at most that many of their eight bytes, so they
share at least ``8 - max_distance`` bytes in place. An inverted index on byte
positions finds such pairs: its postings are keyed by that guaranteed minimum of
positional bytes at once, since the posting of a single byte would hold a 256th
of the corpus. Members of one posting therefore pass the count filter by
construction, and their remaining bits are verified.

Exact copies share one fingerprint and enter the index once. A posting leaves
``max_distance`` bytes open, and links its members in a forest instead of
listing pairs, so a large family of near copies costs no square.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import components
from clickflow.llm.scratch import saved
from clickflow.llm.workers import ship_package
from clickflow.sources.tables import read_table

SEED = 42
BYTES = 8
# Shingles counted at a time, to bound memory on very long texts.
BLOCK = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), BLOCK):
        hashes = np.array(
            [digest(joined[a:b], SEED) for a, b in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as BIGINT; a null text has no word and gives 0."""
    ship_package()

    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(bytes(t), shingle) for t in texts], dtype="int64")

    return of_texts(F.coalesce(text, F.lit("")).cast("binary"))


def fingerprint_text(bits: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def linked_roots(members: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint of a posting, the smallest one it is linked to within the posting."""
    members = np.unique(members)
    if len(members) == 2:
        near = int(np.bitwise_count((members[:1] ^ members[1:]).view(np.uint64))[0]) <= max_distance
        return np.array([members[0], members[0] if near else members[1]])
    spread = np.bitwise_or.reduce(members ^ members[0])
    places = [1 << i for i in range(64) if int(spread) >> i & 1]
    root = np.arange(len(members))
    left, right = [], []
    for size in range(1, max_distance + 1):
        for flips in combinations(places, size):
            partner = members ^ np.array(sum(flips), np.uint64).view(np.int64)
            at = np.minimum(np.searchsorted(members, partner), len(members) - 1)
            hit = np.flatnonzero((members[at] == partner) & (at > np.arange(len(members))))
            left.append(hit)
            right.append(at[hit])
    left, right = np.concatenate(left), np.concatenate(right)
    while True:
        low = root.copy()
        np.minimum.at(low, left, root[right])
        np.minimum.at(low, right, root[left])
        low = low[low]
        if np.array_equal(low, root):
            return members[root]
        root = low


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``(node, other)`` that connect fingerprints ``max_distance`` bits apart or fewer.

    ``prints`` has one row per distinct ``bits``. Fingerprints linked by a chain
    of such steps, and no others, end up connected; not every pair is listed.
    """
    if not 0 < max_distance <= 3:
        raise ValueError("the index links fingerprints 1 to 3 bits apart")
    masks = [
        int(np.array(sum(0xFF << 8 * place for place in places), np.uint64).view(np.int64))
        for places in combinations(range(BYTES), BYTES - max_distance)
    ]
    ship_package()

    @F.pandas_udf("array<bigint>")
    def roots(postings: pd.Series) -> pd.Series:
        return pd.Series([linked_roots(np.asarray(p, np.int64), max_distance) for p in postings])

    postings = (
        prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])))
        .groupBy("pos", "col")
        .agg(F.sort_array(F.collect_list("bits")).alias("members"))
        .where(F.size("members") > 1)
    )
    pairs = F.explode(F.arrays_zip(F.col("members").alias("node"), roots("members").alias("other")))
    return postings.select(pairs.alias("link")).select("link.node", "link.other").where("node != other")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``max_distance`` bits. Texts without a word all have
    fingerprint 0. Rows that repeat a doc_id are judged one by one; a null
    doc_id is never a component's id unless its whole component has none.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("bits")), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    found = components(near_links(distinct, max_distance)).withColumnRenamed("node", "bits")
    nodes = distinct.join(found, "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    ids = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(nodes.join(ids, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest doc_id.

    Rows without a doc_id cannot be told apart and stay; rows that repeat a
    doc_id stay or go together.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle, max_distance)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", fingerprint_text(F.col("bits")).alias("fingerprint"), "component_id")
