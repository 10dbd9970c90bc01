"""Quality rules from a public tokenizer's fertility.

Text that a vocabulary was made for splits into few, varied tokens. Shouting,
symbol soup, tables and stuck text do not: they give fewer characters per token,
more single-byte tokens, or fewer different ones. What is usual differs by
language, so the rejection bands are measured on the corpus itself, per
language. They narrow with the length of a text as averages do, down to what
texts differ by topic and style.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickflow.llm.scratch import saved
from clickflow.llm.words import WordMemory
from clickflow.llm.workers import ship_package
from clickflow.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A text is rejected when one measure is FAR spreads from its language's middle,
# or all of entropy and characters per token are NEAR spreads below it.
FAR = 7.0
NEAR = 3.5
# The least spread of one token's characters and information (bits): keeps the
# bands of a language with few or uniform texts from closing.
LEAST_SPREAD = {"chars_per_token": 1.0, "token_entropy": 4.0, "byte_share": 0.5}
# A middle or spread rests on more texts than this, so that no text is its own measure.
LEAST_OTHERS = 10

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_tokens bigint, chars_per_token double, byte_share double, token_entropy double"
)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pair = np.unique(word[:-1] * len(numbers) + word[1:], return_inverse=True)[1]
    _, window, count = np.unique(pair[:-1] * len(numbers) + word[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


class Fertility:
    """Counts of a text and what a vocabulary makes of its words."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(size)])
        self.kind = np.uint16 if size <= 1 << 16 else np.uint32
        self.tokens = WordMemory(self.encode)

    def encode(self, words: list[bytes]) -> list[bytes]:
        texts = [w.decode("utf-8", "replace") for w in words]
        return [np.array(ids, self.kind).tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def measure(self, text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        chars = len(b"".join(words).decode("utf-8", "replace"))
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        ids = np.frombuffer(b"".join(self.tokens(words)), self.kind)
        counts = (
            len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words), len(ids)
        )
        if not len(ids):
            return (*counts, None, None, None)
        share = np.unique(ids, return_counts=True)[1] / len(ids)
        entropy = float(-(share * np.log2(share)).sum())
        return (*counts, chars / len(ids), float(self.is_byte[ids].mean()), entropy)


_MODELS: dict[str, Fertility] = {}


def measures(text: Column, vocabulary_path: str | None = None) -> Column:
    """A struct of ``MEASURES`` for a text column; a null text has no words, and no words no averages."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    names = [part.split()[0] for part in MEASURES.split(", ")]
    ship_package()

    @F.pandas_udf(MEASURES)
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        if path not in _MODELS:
            _MODELS[path] = Fertility(path)
        return pd.DataFrame([_MODELS[path].measure(bytes(t)) for t in texts], columns=names)

    return of_texts(F.coalesce(text, F.lit("")).cast("binary"))


def weighted_median(values: pd.Series, weights: pd.Series) -> float:
    order = np.argsort(values.to_numpy(), kind="stable")
    reached = np.cumsum(weights.to_numpy()[order])
    return float(values.to_numpy()[order][np.searchsorted(reached, reached[-1] / 2)])


def enough_texts(language: pd.DataFrame, corpus: pd.DataFrame, length_class: int) -> pd.DataFrame:
    """The nearest length classes that hold enough texts together: of the language, else of the corpus."""
    for classes in (language, corpus):
        away = (classes["length_class"] - length_class).abs()
        for reach in sorted(away.unique()):
            near = classes[away <= reach]
            if near["n_texts"].sum() > LEAST_OTHERS:
                return near
    return corpus


def steady_middles(measured: DataFrame) -> DataFrame:
    """``(language, length_class, ..._middle)``; thin classes take theirs from ``enough_texts``."""
    medians = [F.count("*").alias("n_texts"), *[F.percentile_approx(name, 0.5).alias(name) for name in LEAST_SPREAD]]
    corpus = measured.groupBy("length_class").agg(*medians).toPandas()  # a row per power of two

    def of_language(classes: pd.DataFrame) -> pd.DataFrame:
        found = classes[["language", "length_class"]].copy()
        near = [enough_texts(classes, corpus, c) for c in classes["length_class"]]
        for name in LEAST_SPREAD:
            found[f"{name}_middle"] = [weighted_median(rows[name], rows["n_texts"]) for rows in near]
        return found

    schema = "language string, length_class bigint, " + ", ".join(f"{name}_middle double" for name in LEAST_SPREAD)
    return measured.groupBy("language", "length_class").agg(*medians).groupBy("language").applyInPandas(of_language, schema)


def spreads(classes: pd.DataFrame, name: str) -> tuple[float, float]:
    """One token's spread, and the spread between texts that no length averages out.

    Chance alone gives short and long texts the same spread per token; what
    grows with length comes from topic and style. The two cannot be told apart
    with too few texts on one side; the band then does not narrow.
    """
    classes = classes.sort_values("length_class")
    below = classes["n_texts"].cumsum() - classes["n_texts"] / 2
    short = below <= classes["n_texts"].sum() / 2
    if len(classes) > 1 and short.all():
        short.iloc[-1] = False
    sides = []
    for side in (classes[short], classes[~short]):
        if side["n_texts"].sum() <= LEAST_OTHERS:
            spread = max(weighted_median(classes[name], classes["n_texts"]), LEAST_SPREAD[name])
            return spread, spread / weighted_median(classes["n_tokens"], classes["n_texts"]) ** 0.5
        sides.append((weighted_median(side[name], side["n_texts"]) ** 2, np.average(side["n_tokens"], weights=side["n_texts"])))
    (short_variance, short_tokens), (long_variance, long_tokens) = sides
    between = max(0.0, (long_variance - short_variance) / (long_tokens - short_tokens))
    return max(short_variance - between * short_tokens, LEAST_SPREAD[name] ** 2) ** 0.5, between**0.5


def bands(measured: DataFrame) -> DataFrame:
    """The middle of each measure per language and length class, and its spreads per language.

    Lengths fall into classes by powers of two, since longer texts use more
    different tokens. Spreads come from the median distance from the middle,
    times the root of the text's tokens, scaled to a standard deviation. A language
    with few texts takes the corpus's spread, widened by how far the middles of
    the known languages lie apart. The middles are written first: their size is
    then known, and while it is small the join leaves a language that most texts
    share where it is.
    """
    middles = saved(steady_middles(measured), "middles")
    away = measured.join(middles, ["language", "length_class"])
    distances = [F.count("*").alias("n_texts"), F.avg("n_tokens").alias("n_tokens"), *[
        (1.4826 * F.percentile_approx(F.abs(F.col(name) - F.col(f"{name}_middle")) * F.sqrt("n_tokens"), 0.5)).alias(name)
        for name in LEAST_SPREAD
    ]]
    by_class = saved(away.groupBy("language", "length_class").agg(
        *distances, *[F.first(f"{name}_middle").alias(f"{name}_middle") for name in LEAST_SPREAD]
    ), "distances")
    corpus = away.groupBy("length_class").agg(*distances).toPandas()  # a row per power of two
    known = by_class.groupBy("language").agg(F.sum("n_texts").alias("n"), *[
        (F.sum(F.col(f"{name}_middle") * F.col("n_texts")) / F.sum("n_texts")).alias(name) for name in LEAST_SPREAD
    ]).where(F.col("n") > LEAST_OTHERS)
    apart = known.agg(*[F.coalesce(F.stddev(name), F.lit(0.0)).alias(name) for name in LEAST_SPREAD]).first().asDict()

    def of_language(classes: pd.DataFrame) -> pd.DataFrame:
        thin = classes["n_texts"].sum() <= LEAST_OTHERS
        found = {"language": classes["language"].iloc[:1]}
        for name in LEAST_SPREAD:
            spread, between = spreads(corpus if thin else classes, name)
            found[f"{name}_spread"] = spread
            found[f"{name}_between"] = float(np.hypot(between, apart[name])) if thin else between
        return pd.DataFrame(found)

    schema = "language string, " + ", ".join(f"{name}_spread double, {name}_between double" for name in LEAST_SPREAD)
    return middles.join(by_class.groupBy("language").applyInPandas(of_language, schema), "language")


def judge(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``(doc_id, measures..., base_failed, kept)`` for each row of ``docs(doc_id, text, lang)``.

    Fails a text with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED_PERCENT`` percent of them in repeated three-word windows;
    the bands, taken from the texts that pass, decide on the rest. Rows without
    a language share bands of their own. Rows that repeat a doc_id are judged
    one by one.
    """
    measured = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("language"),
                           measures(F.col("text"), vocabulary_path).alias("m"))
    measured = saved(measured.select("doc_id", "language", "m.*"), "fertility").withColumns({
        "length_class": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    })
    limits = saved(bands(measured.where(~F.col("base_failed"))), "bands")

    def distance(name: str) -> Column:
        variance = F.pow(f"{name}_spread", F.lit(2)) / F.col("n_tokens") + F.pow(f"{name}_between", F.lit(2))
        return (F.col(name) - F.col(f"{name}_middle")) / F.sqrt(variance)

    chars, entropy, single = map(distance, LEAST_SPREAD)
    odd = (F.abs(chars) > FAR) | (entropy < -FAR) | (single > FAR) | ((chars < -NEAR) & (entropy < -NEAR))
    return measured.join(limits, ["language", "length_class"], "left").select(
        "doc_id", *[part.split()[0] for part in MEASURES.split(", ")], "base_failed",
        (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` without the documents that ``judge`` rejects.

    Rows without a doc_id cannot be told apart and stay. Of rows that repeat a
    doc_id all go if one is rejected.
    """
    rejected = judge(docs.select("doc_id", "text", "lang"), vocabulary_path).where(~F.col("kept"))
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, fertility and verdict of every document."""
    return judge(read_table(spark, base_dir, "documents"))
