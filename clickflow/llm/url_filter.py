"""Filtering pages by URL: allow and block rules, and a list held in a Bloom filter cascade.

A Bloom filter of the listed hosts also accepts some others. A cascade makes it
exact for a known universe of keys, here every host in the corpus: the second
level encodes the other hosts that the first accepts, the third those listed
ones that the second accepts in turn, until none is left. The levels are small
constants, so judging a page takes no join and no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.literals import constant_array
from clickflow.llm.scratch import saved
from clickflow.sources.tables import read_table

# Host and path; a rule fits its host and all subdomains if the path starts with the rule's.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Words in host names of sites that make poor training text.
UNWANTED = ("adult", "ads", "casino", "pills", "porn", "spam")
BITS_PER_KEY = 10
HASHES = 5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise(F.lit(""))


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits in 64-bit words."""

    number: int
    words: list[int]

    def accepts(self, key: Column) -> Column:
        words = constant_array(self.words, "bigint")
        bits = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), p % 64) for p in places(key, self.number, len(self.words))]
        return sum(bits[1:], bits[0]) == HASHES


def places(key: Column, number: int, words: int) -> list[Column]:
    """The bits of ``key`` in level ``number``."""
    return [F.pmod(F.xxhash64(F.lit(number * HASHES + i), key), F.lit(words * 64)).cast("int") for i in range(HASHES)]


def build_level(keys: DataFrame, number: int) -> Level:
    """A filter of ``keys(key)``; only its ``BITS_PER_KEY`` bits per key come to the driver."""
    words = math.ceil(keys.count() * BITS_PER_KEY / 64)
    bits = keys.select(F.explode(F.array(*places(F.col("key"), number, words))).alias("bit"))
    filled = bits.groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits")
    )
    found = {row.word: row.bits for row in filled.collect()}
    return Level(number, [found.get(i, 0) for i in range(words)])


def build_cascade(universe: DataFrame, listed: Column) -> list[Level]:
    """Levels that tell exactly which keys of ``universe(key)`` satisfy ``listed``."""
    keys = saved(universe.select("key", F.coalesce(listed, F.lit(False)).alias("listed")), "keys")
    encoded, others = keys.where("listed"), keys.where("not listed")
    levels: list[Level] = []
    while not encoded.isEmpty():
        levels.append(build_level(encoded.select("key"), len(levels)))
        encoded, others = saved(others.where(levels[-1].accepts(F.col("key"))), "false-positives"), encoded
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Whether ``key``, one of the universe, is listed: the first level to refuse it tells."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(level.accepts(key), answer).otherwise(F.lit(level.number % 2 == 1))
    return answer


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule, written as host and path, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, what).otherwise(verdict)
    return name, verdict


def judge_pages(pages: DataFrame, unwanted: Column | None = None, rules=RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages(page_id, url)``.

    A fitting rule decides, else the list: ``unwanted``, a condition on the
    column ``key`` (a host), is evaluated once per distinct host and blocks it.
    By default it looks for ``UNWANTED`` words in the host's name. A null URL,
    or one without ``://``, has an empty host and path and is allowed.
    """
    if unwanted is None:
        unwanted = F.col("key").rlike(rf"(^|[.-])({'|'.join(UNWANTED)})([.-]|$)")
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    levels = build_cascade(split.select(F.col("host").alias("key")).distinct(), unwanted)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    listed = F.when(in_cascade(F.col("host"), levels), "block").otherwise("allow")
    return split.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, listed).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return judge_pages(read_table(spark, base_dir, "pages"))
