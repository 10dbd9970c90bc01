"""Sharding documents so that linked ones stay together and shards stay even.

Balanced label propagation: documents start in hashed shards. In each round
every link (an equal text, a site, a thread) names the shard where most of its
documents are, each document adds up the votes of its links, and moves to the
winner as far as that shard's quota allows. What the rounds leave uneven is
settled by moving as few documents as possible, those without links first.

A link that is large beside a shard could never agree on one by votes. There are
few such links, so they get their shards beforehand, several if they need them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.mixing import uniform
from clickflow.llm.scratch import saved
from clickflow.sources.tables import read_table

SHARDS = 16
ROUNDS = 5
IN_PARTITION = (1 << 33) - 1  # the low bits of monotonically_increasing_id


def homes(sizes: DataFrame, capacity: float, shards: int) -> tuple[DataFrame, list[float]]:
    """``(link, parts, part, home)`` of the links that take half a shard or more, and what they fill.

    Each is cut into parts that fit a shard; the largest part goes first, to the
    emptiest shard. A document has few links, so there are not many such links.
    """
    parts = []
    for row in sizes.where(F.col("n") >= max(2.0, capacity / 2)).collect():
        n = math.ceil(row.n / capacity)
        parts += [(row.n / n, row.link, n, part) for part in range(n)]
    filled, placed = [0.0] * shards, []
    for size, link, n, part in sorted(parts, key=lambda p: (-p[0], str(p[1]), p[3])):
        home = filled.index(min(filled))
        filled[home] += size
        placed.append((link, n, part, home))
    link = sizes.schema["link"].dataType.simpleString()
    return sizes.sparkSession.createDataFrame(placed, f"link {link}, parts int, part int, home int"), filled


def propagate(edges: DataFrame, labels: DataFrame, quota: float, round_number: int) -> DataFrame:
    """One round: ``labels(doc_id, shard)`` after the moves that ``edges(doc_id, link, part, home)`` vote for.

    A shard has room for ``quota`` linked documents, less those that stay in it.
    If more want in, a hash of the document and the round picks them.
    """
    linked = edges.join(labels, "doc_id")
    here = linked.groupBy("link", "part", "home", "shard").agg(F.count("*").alias("n"))
    # Of equally full shards each round draws another, as one of them may have no room.
    fullest_one = F.max_by("shard", F.struct("n", F.xxhash64(F.lit(round_number), "link", "shard")))
    fullest = here.groupBy("link", "part").agg(
        F.coalesce(F.max("home"), fullest_one).alias("target"),
        (F.max("n") / F.sum("n")).alias("weight"),
    )
    votes = linked.join(saved(fullest, "targets"), ["link", "part"]).groupBy("doc_id", "shard", "target").agg(
        F.sum("weight").alias("votes")
    )
    stays = F.col("target") == F.col("shard")
    wishes = saved(votes.groupBy("doc_id", "shard").agg(F.max_by("target", F.struct("votes", stays, "target")).alias("target")),
                   "wishes")
    flows = wishes.groupBy("shard", "target").agg(F.count("*").alias("n")).collect()  # at most shards squared
    rate = F.lit(0.0)
    for shard in {row.target for row in flows}:
        stay = sum(row.n for row in flows if row.shard == row.target == shard)
        come = sum(row.n for row in flows if row.target == shard != row.shard)
        rate = F.when(F.col("target") == shard, min(1.0, max(0.0, quota - stay) / max(come, 1))).otherwise(rate)
    moves = uniform(F.lit(round_number), F.col("doc_id")) < rate
    return wishes.select("doc_id", F.when(moves, F.col("target")).otherwise(F.col("shard")).alias("shard"))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``, their gapless position from 0 in ``order``, found without a global window."""
    placed = saved(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("position", F.monotonically_increasing_id()),
        "ranked",
    ).withColumn("part", F.shiftright("position", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count("*").alias("n")).select(  # one row per partition
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    rank = F.col("first") + F.col("position").bitwiseAND(F.lit(IN_PARTITION))
    return placed.join(F.broadcast(starts), "part").withColumn("rank", rank).drop("part", "position", "first")


def propagated(links: DataFrame, total: int, shards: int, rounds: int) -> tuple[DataFrame, Column]:
    """``(doc_id, label, leaves)`` of all documents that share one of ``links(doc_id, link)`` with another.

    Also the shard where any other document starts.
    """
    capacity = total / shards
    links = saved(links.dropna().distinct(), "links")
    sizes = saved(links.groupBy("link").agg(F.count("*").alias("n")).where("n > 1"), "link-sizes")
    placed, filled = homes(sizes, capacity, shards)
    placed = F.broadcast(placed)
    parts = placed.where("part = 0").select("link", "parts")
    cut = links.join(sizes.select("link"), "link").join(F.broadcast(parts), "link", "left")
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0)).cast("int")
    edges = saved(
        cut.select("doc_id", "link", part.alias("part")).join(placed.drop("parts"), ["link", "part"], "left"), "edges"
    )
    start = drawn_shard([max(0.0, capacity - size) for size in filled])
    labels = saved(edges.groupBy("doc_id").agg(F.coalesce(F.max("home"), start).alias("shard")), "labels")
    for i in range(rounds):
        labels = saved(propagate(edges, labels, capacity, i), "labels")
    # Links that have a home may be torn before others, so their documents make room first.
    order = edges.groupBy("doc_id").agg(F.max(F.col("home").isNotNull()).cast("int").alias("leaves"))
    return labels.join(saved(order, "leaving-order"), "doc_id").withColumnRenamed("shard", "label"), start


def drawn_shard(room: list[float]) -> Column:
    """A shard drawn by a hash of the doc_id, in proportion to the room that each has."""
    draw = uniform(F.col("doc_id")) * (sum(room) or 1.0)
    return sum([F.when(draw >= sum(room[: i + 1]), 1).otherwise(0) for i in range(len(room) - 1)], F.lit(0))


def choice(values: list[int], of: Column) -> Column:
    """``values[of]`` for a short list of constants."""
    return F.get(F.array(*[F.lit(v).cast("bigint") for v in values]), of)


def shard_rows(rows: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS, links: DataFrame | None = None) -> DataFrame:
    """``rows(doc_id, ...)`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most. ``links(doc_id, link)`` has any number of
    links per document, by default the column ``link`` of ``rows``; documents that
    share a link are kept in one shard as far as that allows, and a link larger
    than a shard fills several. Null links tie nothing. Rows that repeat a doc_id
    go together, rows without one anywhere. If ``rows`` has columns named
    ``shard`` or ``slot``, they are returned as ``own_shard`` and ``own_slot``.
    """
    total = rows.count()
    labels, start = propagated(rows.select("doc_id", "link") if links is None else links, total, shards, rounds)
    labelled = rows.select("doc_id", F.struct("*").alias("row")).join(labels, "doc_id", "left").select(
        "row", F.coalesce("label", start).alias("label"), F.coalesce("leaves", F.lit(2)).alias("leaves"),
        F.xxhash64("doc_id").alias("draw"),
    )
    placed = ranked(labelled, F.col("label"), F.col("leaves"), F.col("draw"))
    counts = {row.label: row.n for row in placed.groupBy("label").agg(F.count("*").alias("n")).collect()}
    have = [counts.get(i, 0) for i in range(shards)]
    room = [total * (i + 1) // shards - total * i // shards for i in range(shards)]
    first = [sum(have[:i]) for i in range(shards)]
    # Rows beyond a shard's room, numbered through, fill the free slots of the others in order.
    over = [max(0, n - r) for n, r in zip(have, room)]
    lack = [max(0, r - n) for n, r in zip(have, room)]
    place = F.col("rank") - choice(first, F.col("label"))
    spare = place - choice(room, F.col("label")) + choice([sum(over[:i]) for i in range(shards)], F.col("label"))
    to = sum([F.when(F.col("spare") >= sum(lack[: i + 1]), 1).otherwise(0) for i in range(shards - 1)], F.lit(0))
    moved = F.col("place") >= choice(room, F.col("label"))
    free_slot = F.col("spare") - choice([sum(lack[:i]) - have[i] for i in range(shards)], F.col("to"))
    own = [F.col(f"row.`{c}`").alias(f"own_{c}" if c in ("shard", "slot") else c) for c in rows.columns]
    return placed.withColumns({"place": place, "spare": spare}).withColumn("to", to).select(
        *own, F.when(moved, F.col("to")).otherwise(F.col("label")).cast("int").alias("shard"),
        F.when(moved, free_slot).otherwise(F.col("place")).alias("slot"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot; shards hold equal numbers of documents, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("link"),
    )
    return shard_rows(saved(rows, "documents-to-shard")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
