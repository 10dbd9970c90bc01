import random
import re

import corpora

from clickflow.llm import fertility


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = {}
    for window in windows:
        times[window] = times.get(window, 0) + 1
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_match_a_plain_count(spark):
    rows = [r for r in corpora.odd_rows() if len(r[1] or "") < 50_000]
    rows += [(50, "a b c\n \na b c\n#*\na b c d a b <|>", "en", "a", 0)]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    found = {r.doc_id: r for r in fertility.judge(spark.createDataFrame(rows, corpora.SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        counts = slow_counts(text)
        assert tuple(found[doc_id][1:6]) == counts
        assert found[doc_id].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (found[doc_id].kept and found[doc_id].base_failed)


def test_labelled_texts_are_told_apart(spark, data_dir):
    """On labelled documents of a usual length, good ones stay and most bad ones go."""
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    judged = fertility.judge(docs).where("n_words >= 50").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg({"kept": "count"}).selectExpr("quality", "0 AS kept").collect()}
    for quality in kept:
        rows = judged.where(f"quality = {quality}")
        kept[quality] = rows.where("kept").count() / rows.count()
    assert kept[1] > 0.998 and kept[0] < 0.5


def test_stage_keeps_columns_and_clean_texts(spark):
    docs = corpora.odd_docs(spark)
    kept = fertility.drop_low_quality(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {5, 8, 9, 15, 16, *range(19, 31)} <= ids and not {0, 1, 2, 3, 4, 12, 13} & ids
    assert fertility.drop_low_quality(corpora.no_docs(spark)).count() == 0


def soup(seed, words):
    """Made-up symbol soup."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("#~^{}xqzj0189|", k=6)) for _ in range(words))


def test_texts_alone_in_their_class_are_judged_by_others(spark):
    rows = [(i, corpora.sentence(i, 80 + i % 200), "en") for i in range(200)]
    rows += [(1000, soup(1, 20_000), "en"), (1001, soup(2, 150), "rare"),
             (1002, corpora.sentence(900, 3_000), "en"), (1003, corpora.sentence(901, 150), "scarce")]
    judged = fertility.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    kept = {r.doc_id: r.kept for r in judged.where("not base_failed").collect()}
    assert {i: kept[i] for i in range(1000, 1004)} == {1000: False, 1001: False, 1002: True, 1003: True}


def test_long_texts_may_differ_by_topic(spark):
    """A clean long text stays when it is as far off the middle as other topics are."""

    def on_topic(seed, words):
        draw = random.Random(seed)
        known = sorted({w for w in corpora.sentence(5, 6_000).split()})
        weight = draw.uniform(-0.15, 0.15)  # a topic prefers long or short words
        return " ".join(draw.choices(known, [2.0 ** (weight * len(w)) for w in known], k=words))

    rows = [(i, on_topic(i, 60 + 5 * i), "en") for i in range(300)]
    rows += [(1000 + i, on_topic(2000 + i, 40_000), "en") for i in range(8)] + [(2000, soup(3, 20_000), "en")]
    judged = fertility.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    kept = {r.doc_id: r.kept for r in judged.where("not base_failed").collect()}
    assert all(kept[i] for i in range(1000, 1008)) and not kept[2000]
