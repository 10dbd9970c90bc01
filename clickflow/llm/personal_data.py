"""Finding personal data: format rules, and boosted trees over wider candidates.

Four formats are found by rule: e-mail addresses, IP addresses, payment cards
and international phone numbers. High-recall generators also propose anything
that looks a little like them: obfuscated addresses, numbers in groups, long
digit runs; these spans may overlap. Gradient-boosted trees judge the proposals
by format and context. They learn from the corpus: what the rules find, written
anew in the wider forms that the rules miss and left in its place in the text,
against proposals that nothing marks as personal. The threshold is calibrated on
held-out examples for a required precision.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.scratch import saved
from clickflow.llm.workers import ship_package
from clickflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The start of a digit run is the only place where these two can begin.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Proposals: numbers in any grouping, and addresses with the signs spelled out.
NUMBER = re.compile(r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().:/-]{0,2}[0-9]){6,}+")
SPELLED = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,64})+", re.I)
CONTEXT = re.compile(
    r"mail|phone|call|tel|fax|mobile|card|contact|address|account|acct|konto|compte|cuenta|passport|\bssn\b|\bid\b", re.I
)
# Written like a phone number without its plus sign: personal or not, no example of other numbers.
LIKE_PHONE = re.compile(r"(?:[0-9]{1,3}[ .-])?\(?0?[0-9]{3}(?:\) ?|[ ./-])[0-9]{3}[ .-]?[0-9]{4}")
DATE = re.compile(r"(?:[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4})(?:[ :.][0-9 :.]*)?")

HELD_OUT = 0.3
PRECISION = 0.99

FEATURES = ("length", "digits", "groups", "dots", "dashes", "spaces", "at_sign", "plus", "letters", "longest_group",
            "checksum", "context")
# How much of the text around a span its examples keep.
AROUND = 40


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Starts from each ``@``, so that texts without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def rule_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of all that the format rules find, by kind and then from left to right."""
    for start, end in emails(text):
        yield "email", start, end
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def features(text: str, start: int, end: int) -> list[float]:
    """``FEATURES`` of a span: its format, and whether a telling word stands shortly before it."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    return [float(x) for x in (
        len(span), len(digits), len(groups), span.count("."), span.count("-"), span.count(" "), "@" in span,
        span.startswith("+"), sum(map(str.isalpha, span)), max(map(len, groups), default=0),
        len(digits) > 1 and passes_luhn(digits), CONTEXT.search(text, max(0, start - 30), start) is not None,
    )]


def wide_spans(text: str) -> Iterator[tuple[int, int]]:
    """The generators' proposals."""
    for pattern in (NUMBER, SPELLED) if "(at" in text.lower() or "[at" in text.lower() else (NUMBER,):
        for match in pattern.finditer(text):
            yield match.span()


def wider_forms(kind: str, span: str) -> Iterator[str]:
    """A rule's span as people also write it, in forms that no rule finds.

    Nothing in the format of an account or ID number tells it from other
    numbers, so these come after a telling word.
    """
    digits = re.sub("[^0-9]", "", span)
    if kind == "email":
        local, _, domain = span.partition("@")
        yield f"{local} (at) {domain.replace('.', ' (dot) ')}"
        yield f"{local}[at]{domain.replace('.', '[dot]')}"
        yield f"{local} [at] {domain}"
    if kind == "phone":
        national = re.sub(r"^\+[0-9]{1,3}[ .-]+(?=[(0-9])", "", span)
        number = re.sub("[^0-9]", "", national)[-10:]
        yield span[1:]
        yield national.lstrip("+")
        yield f"({number[:3]}) {number[3:6]}-{number[6:]}"
        yield f"0{number[:3]}/{number[3:]}"
        for sign in "-. ":
            yield sign.join((number[:3], number[3:6], number[6:]))
    if kind == "card":
        for sign in "./":
            yield sign.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind in ("phone", "card"):
        for length in (8, 10, 12):
            yield f"account {digits[-length:]}"
        yield f"account {digits[-9:-6]}-{digits[-6:-3]}-{digits[-3:]}"


def examples(text: str, known: list[tuple[str, int, int]], wide: list[tuple[int, int]]) -> Iterator[tuple[float, list[float]]]:
    """``(label, features)``: 1 for known spans in wider forms, 0 for proposals that nothing marks as personal.

    A date is no personal number after a telling word either.
    """
    for kind, start, end in known:
        before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
        for form in wider_forms(kind, text[start:end]):
            written = before + form + after
            for a, b in wide_spans(written):
                if a < len(before) + len(form) <= b:
                    yield 1.0, features(written, a, b)
    for start, end in wide:
        if any(a < end and start < b for _, a, b in known):
            continue
        span, found = text[start:end], features(text, start, end)
        if DATE.fullmatch(span):
            yield 0.0, [*found[:-1], 0.0]
            yield 0.0, [*found[:-1], 1.0]
        elif not found[-1] and "at" not in span.lower() and not LIKE_PHONE.fullmatch(span):
            yield 0.0, found


def find_proposals(docs: DataFrame) -> DataFrame:
    """``(doc_id, found, examples)`` for each row of ``docs``.

    ``found`` holds kind, start, end and features of the rules' spans and,
    without a kind, of the generators'; ``examples`` what the trees can learn from.
    """
    ship_package()

    @F.pandas_udf("found array<struct<kind:string,start:int,end:int,features:array<double>>>, "
                  "examples array<struct<label:double,features:array<double>>>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            known, wide = list(rule_spans(t)), list(wide_spans(t))
            rows.append((
                [{"kind": kind, "start": a, "end": b, "features": features(t, a, b)}
                 for kind, a, b in [*known, *((None, *span) for span in wide)]],
                [{"label": label, "features": x} for label, x in examples(t, known, wide)],
            ))
        return pd.DataFrame(rows, columns=["found", "examples"])

    return docs.select("doc_id", search(F.coalesce("text", F.lit(""))).alias("p")).select("doc_id", "p.*")


def overlaps_known(found: Column, span: Column) -> Column:
    return F.exists(
        found, lambda k: k["kind"].isNotNull() & (k["start"] < span["end"]) & (span["start"] < k["end"])
    )


def weighted_examples(found: DataFrame) -> DataFrame:
    """``(label, features, held_out, weight)``: all examples, those that look alike as one row with their number.

    Formats are few, so the rows hardly grow with the corpus.
    """
    rows = found.select(F.explode("examples").alias("e")).select("e.*", (F.rand(7) < HELD_OUT).alias("held_out"))
    alike = rows.groupBy("label", "features", "held_out").agg(F.count("*").cast("double").alias("weight"))
    return alike.withColumn("features", array_to_vector("features"))


def train(found: DataFrame, precision: float = PRECISION):
    """The trees and the least score at which held-out examples reach ``precision``.

    Both come from all examples. None if the corpus lacks examples of either sort, or no score is precise enough.
    """
    rows = saved(weighted_examples(found), "examples")
    sorts = {(r.label, r.held_out) for r in rows.select("label", "held_out").distinct().collect()}
    if len(sorts) < 4:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="weight").fit(rows.where("not held_out"))
    scored = model.transform(rows.where("held_out")).select("label", "weight", score(F.col("probability")).alias("score"))
    by_score = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.sum(F.col("label") * F.col("weight")), F.sum("weight")
    ).collect()
    threshold, right, chosen = None, 0.0, 0
    for value, labels, n in sorted(by_score, reverse=True):  # at most 101 scores
        right, chosen = right + labels, chosen + n
        if right / chosen < precision:
            break
        threshold = value
    return None if threshold is None else (model, threshold)


def score(probability: Column) -> Column:
    return vector_to_array(probability)[1]


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``(doc_id, spans)`` for each row of ``docs(doc_id, text)``.

    ``spans`` is an array of kind, start and end, in code points, end exclusive:
    what the rules find, by kind, then ``other`` for proposals that the trees
    select and that overlap no rule's span. A null text has none. Rows that
    repeat a doc_id are searched one by one.
    """
    found = saved(find_proposals(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    known = F.filter("found", lambda s: s["kind"].isNotNull())
    plain = F.transform(known, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    trained = train(found, precision)
    if trained is None:
        return found.select("doc_id", plain.alias("spans"))
    model, threshold = trained
    open_spans = found.select("row", "found", F.explode("found").alias("span")).where(
        F.col("span.kind").isNull() & ~overlaps_known(F.col("found"), F.col("span"))
    )
    scored = model.transform(open_spans.select("row", "span", array_to_vector("span.features").alias("features")))
    chosen = scored.where(score(F.col("probability")) >= threshold).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct(
            F.lit("other").alias("kind"), F.col("span.start").alias("start"), F.col("span.end").alias("end")
        ))).alias("others")
    )
    return found.join(chosen, "row", "left").select(
        "doc_id", F.when(F.col("others").isNull(), plain).otherwise(F.concat(plain, "others")).alias("spans")
    )


def span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the rules' spans, and all spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "other")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(span_text(known).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
