"""Small made-up corpora for the tests of corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(seed: int, words: int) -> str:
    """Invented prose."""
    draw = random.Random(seed)
    syllables = ["ta", "ren", "mo", "li", "ther", "an", "so", "ve", "ing", "pa"]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, copies, ties and repeated rows."""
    base = sentence(1, 80)
    texts = [
        None, "", " \t\n", "one", "two words", base, base.upper(), base, base + " end", "É" + base, "é" + base,
        sentence(2, 30_000), "x" * 100_000, "7 " * 5_000, "a\x0bb\x0cc\u00a0d\u2003e <|endoftext|> <s> 中文 ▁ \U0001f600",
        *[sentence(3, 120)] * 4, *[sentence(9 + i, 60 + i) for i in range(12)],
    ]
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "a", "b", None][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[6], rows[6], (None, base, "en", "a", 3), (None, None, None, None, None)]


def odd_docs(spark):
    """``odd_rows`` with extra columns whose names operators might use themselves."""
    names = ("digest", "bits", "copy", "link", "row", "rate", "kept", "component", "language", "shard")
    return spark.createDataFrame(odd_rows(), SCHEMA).selectExpr("*", *[f"'own' AS {name}" for name in names])


def no_docs(spark):
    return odd_docs(spark).limit(0)
