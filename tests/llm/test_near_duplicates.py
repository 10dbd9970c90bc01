import random
import re

import corpora
import numpy as np
import pytest
import xxhash

from clickflow.llm import simhash
from clickflow.llm.components import components


def slow_fingerprint(text: str | None, shingle: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(bits: list[int], distance: int) -> list[int]:
    """For each value the position of the first one that it is linked to."""
    root = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprints_and_components_match_a_pairwise_search(spark):
    rows = [(i, r[1]) for i, r in enumerate(corpora.odd_rows())]
    base = corpora.sentence(5, 400)
    rows += [(100 + i, base.replace("ta", "to", i)) for i in range(25)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    bits = [slow_fingerprint(text) for _, text in rows]
    assert [found[i].bits % 2**64 for i, _ in rows] == bits
    assert [found[i].component_id for i, _ in rows] == [rows[r][0] for r in slow_components(bits, 2)]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_index_links_all_near_fingerprints_and_no_others(spark, distance):
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(12)}
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    prints = spark.createDataFrame([(v,) for v in values], "bits bigint")
    found = {r.node: r.component for r in components(simhash.near_links(prints, distance)).collect()}
    root = slow_components([v % 2**64 for v in values], distance)
    assert [found.get(v, v) for v in values] == [values[r] for r in root]


def test_a_dense_family_of_fingerprints_costs_no_square(spark):
    """All 65,536 values of two bytes are one family: links grow with the values, not their pairs."""
    assert len(set(simhash.linked_roots(np.arange(1 << 16), 2))) == 1


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(7, 7), (500, 400), (400, 500)], "node bigint, other bigint")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def test_one_document_of_each_group_stays(spark):
    docs = corpora.odd_docs(spark)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    # 0 to 2 have no word; 5 to 7 are copies but for case; 15 to 18 are copies.
    assert {0, 5, 15} <= set(ids) and not {1, 2, 6, 7, 16, 17, 18} & set(ids)
    assert ids.count(None) == 2  # rows without an id stay
    assert simhash.drop_near_duplicates(corpora.no_docs(spark)).count() == 0
