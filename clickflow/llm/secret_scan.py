"""Finding secrets in texts: known formats, and random strings told by two Markov models.

Known formats (assignments, access keys, long hexadecimal strings) are found by
pattern. Other strings of twelve characters or more are compared under two
character-pair models: one of random strings, one of ordinary identifiers. Both
are trained on labelled samples from the corpus itself: the values that the
patterns find, and words around them. A string is reported when the
log-likelihood ratio outweighs the odds against a secret.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.literals import constant_array
from clickflow.llm.scratch import saved
from clickflow.sources.tables import read_table

ASSIGNMENT = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
# Kind, pattern, and the capturing group that holds the secret.
KINDS = {
    "assign": (ASSIGNMENT, 1),
    "access": (r"AKIA[A-Z0-9]+", 0),
    "hex": (r"[0-9a-f]{32,}", 0),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}
RANDOM = "random"
ALPHABET = string.ascii_letters + string.digits
LEAST_CANDIDATE = 12
# Letters and digits, tried once at the start of their run. Signs end a candidate,
# so that a path or name before a key is not scored with it. Digits alone are a number.
CANDIDATE = r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{%d,}+" % LEAST_CANDIDATE
# Documents whose words train the model of ordinary identifiers.
SAMPLE_DOCUMENTS = 2000
# How many more ordinary candidates than secrets to expect.
ODDS = 1000.0

SPANS = "array<struct<start:int,end:int,value:string>>"
# Spans added to one array before it is set aside.
BLOCK = 128


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right as ``SPANS``, in code points, end exclusive.

    A match's place follows from the texts between the matches before it. As
    adding to an array copies it, spans are gathered in blocks, and blocks in one array.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    items = F.arrays_zip(between.alias("between"), found.alias("value"))

    def in_blocks(items: Column) -> Column:
        last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))

    def add(state: Column, item: Column) -> Column:
        start = state["end"] + F.char_length(item["between"])
        end = start + F.char_length(item["value"])
        span = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        none = F.struct(state["end"].alias("end"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(block, none, add, lambda done: F.struct(
            done["end"].alias("end"), F.concat(state["blocks"], F.array(done["spans"])).alias("blocks")
        ))

    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    # As the variable of a function, the items are worked out once, not for each block.
    blocks = F.transform(F.array(items), in_blocks)[0]
    spans = F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["blocks"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def overlaps(span: Column, spans: Column) -> Column:
    """Whether ``span`` shares a character with any of ``spans``, which are in order and apart from each other.

    Of those that start before its end, counted by bisection, the last one tells.
    """
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(30))])
    before = F.aggregate(steps, F.lit(0), lambda count, step: F.when(
        F.get(spans, count + step - 1)["start"] < span["end"], count + step
    ).otherwise(count))
    return F.coalesce(F.get(spans, before - 1)["end"] > span["start"], F.lit(False))


def secret_of(kind: str, value: Column) -> Column:
    pattern, group = KINDS[kind]
    return F.regexp_extract(value, pattern, group)


def find_known(docs: DataFrame) -> DataFrame:
    """``(doc_id, assign, access, hex, random)``: spans of each known kind, and candidates for the models."""
    text = F.coalesce("text", F.lit(""))

    def known(kind: str) -> Column:
        spans = matches(text, KINDS[kind][0])
        return F.filter(spans, lambda s: F.char_length(secret_of(kind, s["value"])) >= LEAST[kind]).alias(kind)

    return docs.select("doc_id", *map(known, KINDS), matches(text, CANDIDATE).alias(RANDOM))


def pair_counts(strings: DataFrame) -> dict[str, int]:
    """How often each pair of neighbouring characters of ``ALPHABET`` occurs in ``strings(value)``."""
    chars = F.split("value", "")
    pair = F.zip_with(chars, F.slice(chars, 2, F.char_length("value")), lambda first, second: F.concat(first, second))
    pairs = strings.where(F.char_length("value") > 1).select(F.explode(pair).alias("pair"))
    inside = F.col("pair").rlike(r"^[A-Za-z0-9]{2}\z")
    return {row.pair: row["count"] for row in pairs.where(inside).groupBy("pair").count().collect()}


def following(counts: dict[str, int]) -> list[float]:
    """How likely each character of ``ALPHABET`` follows each other one, by pair.

    Characters seldom or never seen first take the odds of the second one at any place.
    """
    size = len(ALPHABET)
    at_all = {second: 1 + sum(counts.get(first + second, 0) for first in ALPHABET) for second in ALPHABET}
    total, odds = sum(at_all.values()), []
    for first in ALPHABET:
        seen = sum(counts.get(first + second, 0) for second in ALPHABET)
        odds += [(counts.get(first + c, 0) + size * at_all[c] / total) / (seen + size) for c in ALPHABET]
    return odds


def log_ratios(random: dict[str, int], ordinary: dict[str, int]) -> list[float]:
    """The log-likelihood ratio of each character pair, in the order of ``ALPHABET`` squared.

    Half of the random model is uniform, as keys may use the whole alphabet.
    """
    pairs = zip(following(random), following(ordinary))
    return [round(math.log((drawn + 1 / len(ALPHABET)) / 2 / usual), 4) for drawn, usual in pairs]


def train(docs: DataFrame, known: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[float]:
    """Log-likelihood ratios from the known secrets of ``known`` and the words of some ``docs``.

    The words come from about ``sample_documents`` documents, without known
    secrets and strings long enough to be candidates themselves.
    """
    secrets = None
    for kind in KINDS:
        values = known.select(F.explode(kind).alias("span")).select(secret_of(kind, F.col("span.value")).alias("value"))
        secrets = values if secrets is None else secrets.unionByName(values)
    share = min(1.0, sample_documents / max(1, docs.count()))
    text = F.coalesce("text", F.lit(""))
    for pattern, _ in KINDS.values():
        text = F.regexp_replace(text, pattern, " ")
    words = F.explode(F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9]{2,}"), F.lit(0)))
    ordinary = docs.sample(share, seed=7).select(words.alias("value"))
    return log_ratios(
        pair_counts(secrets), pair_counts(ordinary.where(F.char_length("value") < LEAST_CANDIDATE))
    )


def log_ratio(value: Column, ratios: Column) -> Column:
    """The log-likelihood ratio of a string's character pairs: random against ordinary."""

    def add(state: Column, char: Column) -> Column:
        at = F.instr(F.lit(ALPHABET), char)
        # The first character has none before it: its place is below 0, which adds nothing.
        of_pair = F.coalesce(F.get(ratios, (state["at"] - 1) * len(ALPHABET) + at - 1), F.lit(0.0))
        return F.struct(at.alias("at"), (state["total"] + of_pair).alias("total"))

    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(value, ""), start, add, lambda state: state["total"])


def find_secrets(docs: DataFrame, odds: float = ODDS, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``(doc_id, assign, access, hex, random)`` for each row of ``docs(doc_id, text)``: arrays of spans.

    ``random`` holds the strings that only the models tell; they never overlap
    a span of a known kind. A null text has no spans. Rows that repeat a doc_id
    are searched one by one.
    """
    known = saved(find_known(docs), "known-secrets")
    ratios = constant_array(train(docs, known, sample_documents), "double")

    def is_new_secret(span: Column) -> Column:
        new = log_ratio(span["value"], ratios) > math.log(odds)
        for kind in KINDS:
            new = new & ~overlaps(span, F.col(kind))
        return new

    return known.withColumn(RANDOM, F.filter(RANDOM, is_new_secret))


def span_text(*kinds: str) -> Column:
    """``kind:start:end`` of all spans, by start and then in the order of ``kinds``, joined by commas."""

    def ordered(order: int) -> Column:
        return F.transform(kinds[order], lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kinds[order]).alias("kind"),
            s["end"].alias("end"),
        ))

    spans = F.array_sort(F.concat(*map(ordered, range(len(kinds)))))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's secrets: counts by known kind, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(*KINDS).cast("binary"), 256).alias("base_sha256"), span_text(*KINDS, RANDOM).alias("spans"),
    )
