"""Token counts of a unigram vocabulary, without producing tokens.

An Aho-Corasick automaton enumerates every vocabulary piece in a word, and a
dynamic programme over its positions carries the best score and the number of
pieces that reach it. Ties go as in the unigram tokenizers: among equal scores,
the piece that starts earliest wins. A character that no piece covers costs
the lowest score less a penalty and counts one byte token per UTF-8 byte.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickflow.llm.words import WordMemory
from clickflow.llm.workers import ship_package
from clickflow.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # how vocabularies write a space
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The pieces of a vocabulary file that text can match, with their scores.

    A text that spells out a control or byte piece, such as ``<s>``, is plain text.
    """
    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    return [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size()) if not any(is_kind(i) for is_kind in special)
    ]


class UnigramCounter:
    """Counts the tokens of the best-scored segmentation of a text."""

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        # A text falls apart before each run of spaces if no piece reaches across one.
        crosses = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.parts = re.compile(".+" if crosses else f"{SPACE}+[^{SPACE}]*", re.DOTALL)
        self.counts = WordMemory(lambda parts: map(self.count_part, parts))

    def count_part(self, part: str) -> int:
        matches: list[list[tuple[int, float]]] = [[] for _ in part]
        for end, match in self.automaton.iter(part):  # the longest first at each end
            matches[end].append(match)
        scores, counts = [0.0], [0]
        for end, char in enumerate(part, 1):
            best, count = -math.inf, 0
            for length, score in matches[end - 1]:
                reached = scores[end - length] + score
                if reached > best:
                    best, count = reached, counts[end - length] + 1
            if char not in self.single and scores[-1] + self.unknown > best:
                best, count = scores[-1] + self.unknown, counts[-1] + len(char.encode("utf-8", "replace"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        return sum(self.counts(self.parts.findall(SPACE + text.replace(" ", SPACE))))


_COUNTERS: dict[str, UnigramCounter] = {}


def token_count(text: Column, vocabulary_path: str | None = None) -> Column:
    """The number of tokens of a text column as BIGINT; a null or empty text has none."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ship_package()

    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        if path not in _COUNTERS:
            _COUNTERS[path] = UnigramCounter(read_pieces(path))
        return pd.Series([_COUNTERS[path](t) for t in texts], dtype="int64")

    return of_texts(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token count of every document."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text")).alias("n_tokens"))
