import hashlib
import re

import corpora

from clickflow.llm import exact
from clickflow.session import new_location


def plain(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def index(spark):
    return exact.open_index(spark, new_location(spark, "index"), 4)


def test_copies_match_a_plain_grouping(spark):
    groups = {}
    for doc_id, text, *_ in corpora.odd_rows():
        groups.setdefault(plain(text), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max(i for i in ids if i is not None)
        digest = hashlib.sha256(text.encode()).digest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    found = exact.mark_copies(corpora.odd_docs(spark), index(spark), "one")
    key = lambda r: (r[4], r[0] is None, r[0] or 0)
    assert sorted(((*r[:4], bytes(r[4])) for r in found.collect()), key=key) == sorted(expected, key=key)


def test_later_batches_are_held_against_the_index(spark):
    table = index(spark)
    rows = lambda *r: spark.createDataFrame(r, "doc_id bigint, text string")
    first = exact.drop_copies(rows((1, "a"), (2, "A"), (3, "b")), table, "one")
    second = exact.drop_copies(rows((4, "a"), (5, "c"), (6, "c")), table, "two")
    assert sorted(r.doc_id for r in first.collect()) == [2, 3]
    assert [r.doc_id for r in second.collect()] == [6]
    again = exact.mark_copies(rows((4, "a"), (5, "c"), (6, "c")), table, "two")
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in again.collect()) == [(4, 2, False), (5, 6, False), (6, 6, True)]
    assert spark.table(table).count() == 3  # a batch that comes again adds nothing


def test_index_is_joined_in_place(spark):
    table = index(spark)
    groups = spark.createDataFrame([(b"1", 1)], "digest binary, keep_id bigint").repartition(4, "digest")
    plan = exact.unseen(spark, groups, table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_one_row_per_text_stays(spark):
    docs = corpora.odd_docs(spark)
    kept = exact.drop_copies(docs, index(spark), "one")
    assert kept.columns == docs.columns
    texts = [plain(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {plain(r[1]) for r in corpora.odd_rows()}
    assert exact.drop_copies(corpora.no_docs(spark), index(spark), "none").count() == 0
    assert exact.mark_copies(corpora.no_docs(spark), index(spark), "none").count() == 0
