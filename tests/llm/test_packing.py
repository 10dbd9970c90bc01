import os
from collections import defaultdict

import corpora
import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm import packing


def check(rows, texts: dict, window: int):
    """Every document's ids once and in order, sequences gapless; the lengths of the sequences."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    assert documents.keys() == texts.keys()
    for doc_id, pieces in documents.items():
        ids = np.frombuffer(b"".join(p[1] for p in sorted(pieces)), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert {p[2] for p in pieces} == {len(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length
            end += length
        assert end <= window
    return [sum(length for _, length in pieces) for pieces in sequences.values()]


@pytest.mark.parametrize("window,open_windows", [(4096, 64), (64, 3)])
def test_pieces_put_together_are_the_documents(spark, window, open_windows):
    texts = dict(enumerate(r[1] for r in corpora.odd_rows()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    lengths = check(packing.pack(docs, None, window, open_windows).collect(), texts, window)
    # All are full but a few powers of two, which need no padding.
    rest = [n for n in lengths if n != window]
    assert len(rest) == len(set(rest)) and all(n & n - 1 == 0 for n in rest)


def test_stored_texts_are_tokenized_like_the_whole_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    check(packing.pack(docs).collect(), {r.doc_id: r.text for r in docs.collect()}, packing.WINDOW)


def test_repeated_rows_and_no_rows(spark):
    docs = corpora.odd_docs(spark)
    starts = packing.pack(docs).where("start = 0")
    assert starts.count() == docs.count()
    assert packing.pack(corpora.no_docs(spark)).count() == 0
