import random
import zlib
from collections import Counter, defaultdict

import corpora
from pyspark.sql import functions as F

from clickflow.llm import sharding


def shard(spark, links, shards=16):
    rows = spark.createDataFrame(list(enumerate(links)), "doc_id bigint, link string")
    return sharding.shard_rows(rows, shards).collect()


def test_shards_are_even_and_slots_gapless(spark):
    for n in (0, 1, 15, 16, 100):
        found = shard(spark, map(str, range(n)))
        slots = defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        sizes = [len(slots[i]) for i in range(16)]
        assert len(found) == n and max(sizes) - min(sizes) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_linked_rows_share_a_shard(spark):
    """Of many small groups all but a few stay whole; one with a third of all rows fills whole shards."""
    links = [f"pair{i // 2}" for i in range(400)] + ["hot"] * 400 + [f"single{i}" for i in range(400)]
    shards = defaultdict(Counter)
    for r in shard(spark, links):
        shards[r.link][r.shard] += 1
    assert sum(len(found) > 1 for link, found in shards.items() if link != "hot") <= 4
    assert len(shards["hot"]) <= 8


def test_odd_documents(spark):
    rows = corpora.odd_docs(spark).withColumn("link", F.col("text"))
    found = sharding.shard_rows(rows).collect()
    assert len(found) == len(corpora.odd_rows()) and {r.own_shard for r in found} == {"own"}
    assert Counter(r.text for r in found) == Counter(text for _, text, *_ in corpora.odd_rows())


def test_rounds_keep_communities_together(spark):
    """Documents with three links each, nearly all within a community of 30; shards hold two communities."""
    draw = random.Random(2)
    links = []
    for doc in range(960):
        community = doc // 30 if draw.random() < 0.95 else draw.randrange(32)
        links += [(doc, f"{community}-{topic}") for topic in draw.sample(range(8), 3)]
    edges = spark.createDataFrame(links, "doc_id bigint, link string")
    members = defaultdict(list)
    for doc, link in links:
        members[link].append(doc)
    pairs = [(a, b) for docs in members.values() for a in docs for b in docs if a < b]

    def cut(rounds):
        found = sharding.shard_rows(spark.range(960).toDF("doc_id"), rounds=rounds, links=edges).collect()
        assert set(Counter(r.shard for r in found).values()) == {60}
        shard = {r.doc_id: r.shard for r in found}
        return sum(shard[a] != shard[b] for a, b in pairs) / len(pairs)

    assert cut(0) > 0.9 and cut(6) < 0.6


def test_shard_of_every_document(spark, tables):
    """Sizes, checksums and slots of the query against the stored texts."""
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = sharding.document_shards(spark, tables).collect()
    assert Counter(r.doc_id for r in found) == Counter(docs.keys())
    groups = defaultdict(set)
    for r in found:
        text = (docs[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "rows", None)
        groups[text].add(r.shard)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(len(shards) > 1 for shards in groups.values()) <= 0.05 * sum(n > 1 for n in Counter(docs.values()).values()) + 1
