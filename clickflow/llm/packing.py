"""Packing token ids into training sequences of a fixed length.

Each partition packs online with a bounded number of open windows: a document's
last piece goes where it fits best; when it fits nowhere, its head fills up the
fullest window, which is emitted, and the rest is placed anew. Documents longer
than a window are cut into whole windows first. What is still open at the end of
a partition is poured together, and the leftovers of many partitions are merged
by a second, small job. Only the last sequence of such a merge is not full; it
is cut into power-of-two lengths, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm.scratch import saved
from clickflow.llm.words import WordMemory
from clickflow.llm.workers import ship_package
from clickflow.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
WINDOW = 4096
OPEN_WINDOWS = 64
# Partitions whose leftovers (less than a window each) are merged in one task.
MERGED_PARTITIONS = 1024
ID = 4  # bytes of a token id: little-endian, unsigned

SCHEMA = (
    "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, partition int"
)


def ids_of(values: Iterable[int]) -> bytes:
    return b"".join(int(v).to_bytes(ID, "little") for v in values)


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: as itself if it prints in Latin-1, else from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(0x100) if byte not in prints]
    return {byte: chr(byte) for byte in prints} | {byte: chr(0x100 + i) for i, byte in enumerate(rest)}


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer treats the words between white space independently, so
    each distinct word is encoded once per worker. Texts that may hold the
    string of a special token are encoded as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.ids = [ids_of([i]) for i in range(self.tokenizer.get_vocab_size())]
        self.letters = byte_letters()
        self.stems = WordMemory(self.encode_stems)
        self.marks = WordMemory(self.encode_all, limit=10_000)
        self.words = WordMemory(self.compute)

    def encode_stems(self, stems: list[str]) -> list[bytes]:
        """Ids of lower-case Latin letters, which are one word for the model as they stand."""
        tokenize, ids = self.tokenizer.model.tokenize, self.ids
        return [
            b"".join([ids[t.id] for t in tokenize(
                stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.letters)
            )])
            for stem in stems
        ]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        return [ids_of(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def compute(self, words: list[bytes]) -> list[bytes]:
        """Ids of words. Latin letters, with or without marks behind them, skip the normaliser."""
        found: dict[bytes, bytes] = {}
        plain, stems, tails, other, texts = [], [], [], [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            stem = text.rstrip(".,;:!?")
            if stem.isalpha() and max(stem) < "\u0130":
                plain.append(word)
                stems.append(stem.lower())
                tails.append(text[len(stem):])
            else:
                other.append(word)
                texts.append(text)
        for word, ids, end in zip(plain, self.stems(stems), self.marks(tails)):
            found[word] = ids + end
        found.update(zip(other, self.encode_all(texts)))
        return [found[w] for w in words]

    def __call__(self, text: bytes) -> bytes:
        if b"<|" in text:
            return self.encode_all([text.decode("utf-8", "replace")])[0]
        return b"".join(self.words(text.lower().split()))


class OpenWindows:
    """Windows being filled; ``emitted`` collects pieces ``(document, start, ids, sequence, offset)``."""

    def __init__(self, size: int, most: int, first_sequence: int):
        self.size, self.most, self.next_sequence = size, most, first_sequence
        self.open: list[tuple[int, list]] = []  # (ids in it, its pieces)
        self.emitted: list[tuple] = []

    def emit(self, pieces: list) -> None:
        offset = 0
        for document, start, ids in pieces:
            self.emitted.append((document, start, ids, self.next_sequence, offset))
            offset += len(ids) // ID
        self.next_sequence += 1

    def place(self, document, start: int, ids: bytes) -> None:
        size = self.size * ID
        while len(ids) >= size:
            self.emit([(document, start, ids[:size])])
            start, ids = start + self.size, ids[size:]
        while ids:
            length = len(ids) // ID
            fitting = [i for i, (used, _) in enumerate(self.open) if used + length <= self.size]
            if fitting:
                best = max(fitting, key=lambda i: self.open[i][0])
            elif len(self.open) < self.most:
                self.open.append((0, []))
                best = len(self.open) - 1
            else:
                best = max(range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open[best]
            taken = min(length, self.size - used)
            pieces.append((document, start, ids[: taken * ID]))
            self.open[best] = (used + taken, pieces)
            if used + taken == self.size:
                self.emit(self.open.pop(best)[1])
            start, ids = start + taken, ids[taken * ID :]

    def pour_together(self) -> list:
        """Fill windows from all that are open; the pieces of the one that stays open."""
        rest = [piece for _, pieces in self.open for piece in pieces]
        self.open, self.most = [], 1
        for piece in rest:
            self.place(*piece)
        return self.open.pop()[1] if self.open else []


def _rows(pieces: Iterable[tuple], partition: int | None) -> pa.RecordBatch:
    """Pieces ``((doc_id, doc_tokens), start, ids, sequence, offset)`` as a batch of ``SCHEMA``."""
    columns = list(zip(*[(d[0], s, i, d[1], q, o, partition) for d, s, i, q, o in pieces])) or [()] * 7
    long = pa.int64()
    types = {"doc_id": long, "start": long, "ids": pa.binary(), "doc_tokens": long, "sequence_id": long,
             "offset": long, "partition": pa.int32()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, types.values())], names=list(types)
    )


def pack(
    docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """The token ids of ``docs(doc_id, text)`` in sequences of at most ``window``, one row per piece.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``ids`` (the piece, 4 bytes per id), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence, gapless from 0. Every document ends with the
    id ``END_OF_DOCUMENT``; a null or empty text is just that id. Rows that
    repeat a doc_id, or have none, are documents of their own. Sequence ids are
    unique, not consecutive.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ship_package()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _tokenizer(path), ids_of([END_OF_DOCUMENT])
        partition = TaskContext.get().partitionId()
        windows = OpenWindows(window, open_windows, partition << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                windows.place((doc_id, len(ids) // ID), 0, ids)
                if len(windows.emitted) >= 1000:
                    yield _rows(windows.emitted, None)
                    windows.emitted = []
        rest = windows.pour_together()
        yield _rows(windows.emitted, None)
        yield _rows([(*piece, None, None) for piece in rest], partition)

    def merge(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by([("partition", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        group = rows.column("partition")[0].as_py() // MERGED_PARTITIONS
        windows = OpenWindows(window, 1, 1 << 62 | group << 32)
        for row in rows.to_pylist():
            windows.place((row["doc_id"], row["doc_tokens"]), row["start"], row["ids"])
        rest = windows.pour_together()
        left = sum(len(ids) for _, _, ids in rest) // ID
        while left:
            windows.size = 1 << left.bit_length() - 1
            for piece in rest:
                windows.place(*piece)
            rest = windows.open.pop()[1] if windows.open else []
            left -= windows.size
        return pa.Table.from_batches([_rows(windows.emitted, None)])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    packed = saved(texts.mapInArrow(pack_partition, SCHEMA), "packed", "zstd")
    merged = (
        packed.where(F.col("sequence_id").isNull())
        .groupBy(F.floor(F.col("partition") / MERGED_PARTITIONS))
        .applyInArrow(merge, SCHEMA)
    )
    return packed.where(F.col("sequence_id").isNotNull()).unionByName(merged).drop("partition")


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, with what it remembers."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = pack(read_table(spark, base_dir, "documents"))
    return pieces.select(
        "doc_id", "start", F.expr(f"octet_length(ids) div {ID}").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
