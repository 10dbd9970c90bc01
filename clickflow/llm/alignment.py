"""Alignment of the tokens that two tokenizers cut the same text into.

Byte offsets where both tokenizers end a token cut a text into groups. Long
stretches have one token of each per group, so the arrays of token ends agree at
a constant shift of the index: slices of doubling length are compared at the
current shift and skipped whole, and only where they differ are the ends walked
one by one until they meet again, which gives the next shift. Neither tokenizer
reaches across words, nor from a Latin word into the marks behind it, so each worker
does this once for every word and every tail of marks that it meets, over the joined
token ends of all that are new to it in several documents.

Tokens that share a group are linked. How many documents hold a pair of ids
linked is counted over the whole corpus. Documents are handled in blocks of
bounded size, each with one list of its distinct pairs, so that only these lists
are aggregated and looked up, never a row per link.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickflow.llm.packing import byte_letters
from clickflow.llm.scratch import saved
from clickflow.llm.words import WordMemory
from clickflow.llm.workers import ship_package
from clickflow.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space

# Links that one block of documents may hold before it is closed.
BLOCK_LINKS = 1_000_000
# Characters of text whose new words are aligned together.
TEXT_TOGETHER = 1_000_000
# Groups with more links than this are counted by distinct ids, not link by link.
LARGE_GROUP = 4096

# White space and other characters, as the byte-level tokenizer splits words.
WHITE, BLACK = "[^\\S\x1c-\x1f]", "[\\S\x1c-\x1f]"
OTHER_WHITE = "[^\\S \x1c-\x1f]"
# Both tokenizers end a token before a space that follows a character which is
# not white. A part lies between two such places, without its first space.
PART = re.compile(f" ({WHITE}*(?:{BLACK}+(?:{OTHER_WHITE}{WHITE}*)?)*)")
WHITE_THEN_SPACE = re.compile(f"{WHITE} ")
LATIN = "".join(c for c in map(chr, range(0x130)) if c.isalpha())
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\n"  # no apostrophe: A keeps "'s" and the like together
STEM = "a"  # stands for the word before a tail: one token on either side

SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "block bigint, links binary, times binary, pairs array<bigint>, holders array<bigint>"
)


class TokenPairing:
    """Aligns the tokens of a byte-level tokenizer (A) and a piece tokenizer (B) for the same text."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        to_byte = {letter: byte for byte, letter in byte_letters().items()}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(to_byte.get(c, 63) for c in name) for name in names]
        self.bytes_b = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in ts], "int64") for ts in (self.bytes_a, self.bytes_b))
        self.names_a, self.names_b = ([str(i) for i in range(len(ts))] for ts in (self.bytes_a, self.bytes_b))
        crossing = re.compile(f"{BLACK} ")
        if any(crossing.search(self.b.id_to_piece(i).replace(SPACE, " ")) for i in range(len(self.bytes_b))):
            raise ValueError(f"{path_b} has pieces that reach across words")
        self.letters = byte_letters()
        reached = "".join({m for i in range(len(self.bytes_b)) for m in re.findall(f"[{LATIN}]([^{LATIN}])", self.b.id_to_piece(i))})
        marks = re.escape("".join(c for c in MARKS if c not in reached))
        self.word_and_tail = re.compile(f"([{LATIN}]+)([{marks}].*)?", re.DOTALL)
        self.words = WordMemory(self.align_words, limit=200_000)
        self.tails = WordMemory(self.align_tails, limit=50_000)
        self.parts = WordMemory(self.align_parts, limit=200_000)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """A's ids of Latin words behind a space, each of which is one word for the model as it stands."""
        space, letters = self.letters[32], self.letters
        return [
            [t.id for t in self.a.model.tokenize(
                space + (word if word.isascii() else word.encode().decode("latin-1").translate(letters))
            )]
            for word in words
        ]

    def encode_all(self, parts: list[str]) -> list[list[int]]:
        """A's ids of any parts behind a space."""
        return [e.ids for e in self.a.encode_batch_fast([" " + part for part in parts], add_special_tokens=False)]

    def align_parts(self, parts: list[str]) -> list[tuple | None]:
        """``align_tokens`` of each part. Latin words and their tails are looked up apart and joined."""
        aligned: list = [None] * len(parts)
        at, words, at_tail, tails, at_other, other = [], [], [], [], [], []
        for i, part in enumerate(parts):
            if found := self.word_and_tail.fullmatch(part):
                word, tail = found.groups()
                at.append(i)
                words.append(word)
                if tail:
                    at_tail.append(i)
                    tails.append(tail)
            else:
                at_other.append(i)
                other.append(part)
        for i, word in zip(at, self.words(words)):
            aligned[i] = word
        for i, tail in zip(at_tail, self.tails(tails)):
            word = aligned[i]
            if word and tail:
                groups, links, *numbers = zip(word, tail)
                aligned[i] = (";".join(groups), b"".join(links), *map(sum, numbers))
            else:
                aligned[i] = None
        for i, whole in zip(at_other, self.align_tokens(other, self.encode_all(other))):
            aligned[i] = whole
        return aligned

    def align_words(self, words: list[str]) -> list[tuple | None]:
        return self.align_tokens(words, self.encode_words(words))

    def align_tails(self, tails: list[str]) -> list[tuple | None]:
        """``align_tokens`` of what follows a word, without the word."""
        parts = [STEM + tail for tail in tails]
        found = self.align_tokens(parts, self.encode_all(parts))
        return [
            part and (part[0].split(";", 1)[1], part[1][16:], *(number - 1 for number in part[2:])) for part in found
        ]

    def align_tokens(self, parts: list[str], tokens_a: list[list[int]]) -> list[tuple | None]:
        """``(groups, links, tokens of A, tokens of B, number of groups, number of links)`` of each part.

        ``tokens_a`` are A's ids of the parts. ``links`` packs each pair of ids with
        how often it is linked. A part has None where either tokenizer does not give
        back its bytes.
        """
        bytes_a, bytes_b = self.bytes_a, self.bytes_b
        space = [self.b.piece_to_id(SPACE)]  # a text's last space, which encodes to nothing on its own
        aligned: list = [None] * len(parts)
        same, a, b, sizes = [], [], [], []
        for i, (part, ids_a, ids_b) in enumerate(zip(parts, tokens_a, self.b.encode(parts, num_threads=1))):
            text, ids_b = b" " + part.encode("utf-8", "replace"), ids_b or space
            if text == b"".join([bytes_a[i] for i in ids_a]) == b"".join([bytes_b[i] for i in ids_b]):
                same.append(i)
                sizes.append((len(ids_a), len(ids_b)))
                a += ids_a
                b += ids_b
        if not same:
            return aligned
        groups, in_a, in_b = self.groups(a, b)
        ends = np.searchsorted(np.cumsum(in_a), np.cumsum([n for n, _ in sizes])) + 1  # groups up to each part's end
        of_group, pairs, times = link_pairs(np.array(a), np.array(b), in_a, in_b, len(bytes_b))
        links = np.column_stack([pairs, times]).tobytes()
        link_ends = np.searchsorted(of_group, ends).tolist()
        totals = np.diff(np.concatenate([[0], np.cumsum(in_a * in_b)[ends - 1]])).tolist()
        group, link = 0, 0
        for i, (n_a, n_b), end, link_end, total in zip(same, sizes, ends.tolist(), link_ends, totals):
            packed = links[16 * link : 16 * link_end]
            aligned[i] = (";".join(groups[group:end]), packed, n_a, n_b, end - group, total)
            group, link = end, link_end
        return aligned

    def groups(self, a: list[int], b: list[int]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The groups as text, and how many tokens of A and of B each has."""
        names_a, names_b = [self.names_a[i] for i in a], [self.names_b[i] for i in b]
        groups: list[str] = []
        sizes_a: list[int] = []
        sizes_b: list[int] = []
        for i, i_end, j, j_end, single in stretches(np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])):
            if single:
                groups.extend(map("|".join, zip(names_a[i:i_end], names_b[j:j_end])))
                sizes_a.extend([1] * (i_end - i))
                sizes_b.extend([1] * (i_end - i))
            else:
                groups.append(",".join(names_a[i:i_end]) + "|" + ",".join(names_b[j:j_end]))
                sizes_a.append(i_end - i)
                sizes_b.append(j_end - j)
        return groups, np.array(sizes_a), np.array(sizes_b)

    def __call__(self, text: str | None) -> list[tuple]:
        """The aligned parts of space and text; none where either tokenizer does not give back its bytes."""
        return next(self.align_texts([text]))

    def align_texts(self, texts: list[str | None]) -> Iterator[list[tuple]]:
        """The aligned parts of each text; words new to this worker are aligned together."""
        parts = [parts_of(text) for text in texts]
        aligned, end = self.parts(list(chain.from_iterable(parts))), 0
        for n in map(len, parts):
            start, end = end, end + n
            found = aligned[start:end]
            yield [] if None in found else found


def parts_of(text: str | None) -> list[str]:
    """The text cut where both tokenizers end a token; see ``PART``."""
    if not text:
        return []
    return PART.findall(" " + text) if text[0] == " " or WHITE_THEN_SPACE.search(text) else text.split(" ")


def stretches(ends_a: np.ndarray, ends_b: np.ndarray) -> Iterator[tuple[int, int, int, int, bool]]:
    """``(a, a_end, b, b_end, single)``: token ranges that cover both texts in order.

    A single range has one token of each side per group; any other is one
    group. Both arrays are rising and end with the same offset.
    """
    raw_a, raw_b = ends_a.astype("uint64").tobytes(), ends_b.astype("uint64").tobytes()
    at_a, at_b = ends_a.tolist(), ends_b.tolist()
    i, j, n = 0, 0, len(at_a)
    while i < n:
        a, b = at_a[i], at_b[j]
        first, first_b = i, j
        if a == b:
            i, j, step, growing = i + 1, j + 1, 1, True
            while step and i < n:
                if raw_a[8 * i : 8 * (i + step)] == raw_b[8 * j : 8 * (j + step)]:
                    step_taken = min(step, n - i)
                    i, j = i + step_taken, j + step_taken
                    step = step * 2 if growing else step // 2
                else:
                    step, growing = step // 2, False
            yield first, i, first_b, j, True
        else:
            while a != b:
                if a < b:
                    i += 1
                    a = at_a[i]
                else:
                    j += 1
                    b = at_b[j]
            i, j = i + 1, j + 1
            yield first, i, first_b, j, False


def link_pairs(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, width: int):
    """``(group, pair, times)`` of all links, by group; a pair is ``a * width + b``.

    ``a`` and ``b`` are ids in order, ``sizes_a`` and ``sizes_b`` the tokens of
    each group. Links of large groups are counted by distinct ids, others come
    one by one, each with ``times`` 1.
    """
    links = sizes_a * sizes_b
    start_a, start_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    a = a.astype("int64") * width
    large = np.flatnonzero(links > LARGE_GROUP)
    small = np.where(links > LARGE_GROUP, 0, links)
    group = np.repeat(np.arange(len(links)), small)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(small) - small, small)
    of_b = sizes_b[group]
    found = [(group, a[start_a[group] + nth // of_b] + b[start_b[group] + nth % of_b], np.ones(len(nth), "int64"))]
    for i in large:
        ids_a, n_a = np.unique(a[start_a[i] :][: sizes_a[i]], return_counts=True)
        ids_b, n_b = np.unique(b[start_b[i] :][: sizes_b[i]], return_counts=True)
        pairs = np.add.outer(ids_a, ids_b).ravel()
        found.append((np.full(len(pairs), i), pairs, np.multiply.outer(n_a, n_b).ravel()))
    group, pairs, times = map(np.concatenate, zip(*found))
    order = np.argsort(group, kind="stable") if len(large) else slice(None)
    return group[order], pairs[order], times[order]


class Block:
    """Aligned documents whose links share one list of distinct pairs."""

    def __init__(self, number: int):
        self.number = number
        self.rows: list[tuple] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.n_links = 0

    def add(self, doc_id: int | None, parts: list[tuple]) -> None:
        groups, packed, *numbers = list(zip(*parts)) or [()] * 6
        links = np.frombuffer(b"".join(packed), "int64").reshape(-1, 2)
        distinct, place = np.unique(links[:, 0], return_inverse=True)
        self.pairs.append(distinct)
        self.times.append(np.bincount(place, links[:, 1], len(distinct)).astype("uint64"))
        self.n_links += len(distinct)
        self.rows.append((doc_id, *map(sum, numbers), ";".join(groups)))

    def batch(self) -> pa.RecordBatch:
        """Its documents, each with its links as positions in the list of pairs, then one row with that list."""
        pairs, place, holders = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        ends = np.cumsum([len(p) for p in self.pairs])
        links = [part.astype("uint32").tobytes() for part in np.split(place, ends[:-1])]
        times = [part.tobytes() for part in self.times]
        n = len(self.rows)
        columns = [list(column) + [None] for column in zip(*self.rows)]
        columns += [[self.number] * (n + 1), [*links, None], [*times, None], [None] * n + [pairs], [None] * n + [holders]]
        longs = pa.list_(pa.int64())
        kinds = [pa.int64()] * 5 + [pa.string(), pa.int64(), pa.binary(), pa.binary(), longs, longs]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def read_together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """The ids and texts of several documents at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = text.as_py()
            ids.append(doc_id)
            texts.append(raw and raw.decode("utf-8", "replace"))
            size += len(raw or b"")
            if size >= TEXT_TOGETHER:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


_PAIRINGS: dict[tuple[str, str], TokenPairing] = {}


def align(docs: DataFrame, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """The token groups of each of ``docs(doc_id, text)``, in blocks that ``with_link_counts`` takes.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of both sides in order. A
    null or empty text, or one whose bytes either tokenizer does not give back,
    has no tokens and no groups. Other columns of ``docs`` are left out; rows
    that repeat a doc_id, or have none, are documents of their own. Every block
    ends with a row of its own that lists the block's distinct ``pairs``.
    """
    path_a = path_a or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    path_b = path_b or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)
    ship_package()

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (path_a, path_b) not in _PAIRINGS:
            _PAIRINGS[path_a, path_b] = TokenPairing(path_a, path_b)
        pairing = _PAIRINGS[path_a, path_b]
        block = Block(TaskContext.get().partitionId() << 32)
        gc.disable()  # it would walk all remembered words, over and over, and there are no cycles to find
        try:
            for ids, texts in read_together(batches):
                for doc_id, parts in zip(ids, pairing.align_texts(texts)):
                    block.add(doc_id, parts)
                    if block.n_links >= BLOCK_LINKS:
                        yield block.batch()
                        block = Block(block.number + 1)
            if block.rows:
                yield block.batch()
        finally:
            gc.enable()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(align_partition, SCHEMA)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``(pair, count, is_best)``: in how many documents each pair of ids is linked, and if no pair of its A id has more."""
    listed = aligned.where(F.col("pairs").isNotNull()).select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
    counts = listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("count"))
    # An A id has one row per id of B at most.
    of_a = Window.partitionBy(F.expr(f"pair div {width}"))
    return counts.withColumn("is_best", F.col("count") == F.max("count").over(of_a))


def with_link_counts(aligned: DataFrame, path_b: str | None = None) -> DataFrame:
    """``align``'s documents with ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is in as many documents as any pair
    of that A id, ``count_sum`` adds up the documents of all links' pairs. Columns
    added to ``aligned`` stay.
    """
    path_b = path_b or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)
    width = SentencePieceProcessor(model_file=path_b).get_piece_size()
    aligned = saved(aligned, "aligned", "zstd")
    places = aligned.where(F.col("pairs").isNotNull()).select(
        F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair")
    )
    found = places.join(pair_counts(aligned, width), "pair").select("of_block", "place", "count", "is_best")
    documents = aligned.where(F.col("pairs").isNull()).drop("pairs", "holders")
    kept = [field for field in documents.schema if field.name not in ("block", "links", "times")]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)

    def score(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        count, best = np.zeros(len(pairs), "int64"), np.zeros(len(pairs), "int64")
        place = pairs["place"].to_numpy()
        count[place], best[place] = pairs["count"].to_numpy(), pairs["is_best"].to_numpy()
        sums = []
        for links, times in zip(documents["links"], documents["times"]):
            at, n = np.frombuffer(links.as_py(), "uint32"), np.frombuffer(times.as_py(), "uint64").astype("int64")
            sums.append((int(n @ best[at]), int(n @ count[at])))
        out = documents.select([field.name for field in kept])
        n_best, count_sum = zip(*sums) if sums else ((), ())
        out = out.append_column("n_best", pa.array(n_best, pa.int64()))
        return out.append_column("count_sum", pa.array(count_sum, pa.int64()))

    return (
        documents.groupBy("block").cogroup(found.groupBy("of_block"))
        .applyInArrow(score, f"{schema}, n_best bigint, count_sum bigint")
    )


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two public tokenizers' tokens align in every document, with a digest of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align(read_table(spark, base_dir, "documents")).withColumn("groups_sha256", digest).drop("groups")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return with_link_counts(aligned).select(*columns)
