"""Token alignment against a walk over both tokenizers' tokens of whole texts."""

import hashlib
import os
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickflow.llm import alignment
from llm.corpora import no_docs, odd_docs


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_VOCABULARY))


def tokens(text, tokenizers):
    """``(id, bytes)`` of both sides; nothing where the bytes are not those of space and text."""
    a, b = tokenizers
    letters = {letter: byte for byte, letter in alignment.byte_letters().items()}
    side_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    side_b = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    whole = (" " + text).encode()
    same = all(b"".join(t for _, t in side) == whole for side in (side_a, side_b))
    return (side_a, side_b) if text and same else ([], [])


def groups(side_a, side_b):
    """Groups of ids, one token at a time."""
    found, a, b = [], list(side_a), list(side_b)
    while a:
        (i, left), (j, right) = a.pop(0), b.pop(0)
        ids, size = ([i], [j]), len(left) - len(right)
        while size:
            i, more = (a if size < 0 else b).pop(0)
            ids[size > 0].append(i)
            size += len(more) if size < 0 else -len(more)
        found.append(ids)
    return found


def expected(rows, tokenizers):
    aligned = [(doc_id, *tokens(text or "", tokenizers)) for doc_id, text in rows]
    cut = [groups(a, b) for _, a, b in aligned]
    links = [Counter() for _ in rows]
    for counter, found in zip(links, cut):
        for a, b in found:
            for i, n in Counter(a).items():
                for j, m in Counter(b).items():
                    counter[i, j] += n * m
    holders = Counter(pair for counter in links for pair in counter)
    best = defaultdict(int)
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    for (doc_id, a, b), found, counter in zip(aligned, cut, links):
        text = ";".join(",".join(map(str, i)) + "|" + ",".join(map(str, j)) for i, j in found)
        yield (
            doc_id, len(a), len(b), len(found), sum(counter.values()),
            sum(n for pair, n in counter.items() if holders[pair] == best[pair[0]]),
            sum(n * holders[pair] for pair, n in counter.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        )


def test_every_document_as_by_hand(spark, tables, tokenizers):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    found = alignment.aligned_documents(spark, tables)
    assert Counter(map(tuple, found.collect())) == Counter(expected(rows, tokenizers))


def test_odd_rows(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 50)  # many blocks
    docs = odd_docs(spark)
    found = alignment.with_link_counts(alignment.align(docs))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert Counter(
        (r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"],
         hashlib.sha256(r["groups"].encode()).hexdigest() if r["groups"] else "") for r in found.collect()
    ) == Counter(expected(rows, tokenizers))
    assert alignment.with_link_counts(alignment.align(no_docs(spark))).count() == 0


def test_white_space_and_marks(tokenizers):
    folder = os.environ["TOKENIZER_DIR"]
    pairing = alignment.TokenPairing(*(
        os.path.join(folder, name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)
    ))
    texts = [
        " ", "\n", "  lead", "trail ", "trail  ", "x\n y \n\n  z", "!\x1c a", "a\x85 b", "a\r\n b;\r\n\r\n c", "▁a b",
        "<|endoftext|> <unk> <s>", "don't  we'll", "a \tb\t c", "中文 中文。 ！", "a　 b \x00 ½ ", "x" * 3001, "é" * 300,
    ]
    for text in texts:
        parts = pairing(text)
        joined = ";".join(",".join(map(str, i)) + "|" + ",".join(map(str, j)) for i, j in groups(*tokens(text, tokenizers)))
        assert ";".join(part[0] for part in parts) == joined, text


def test_words_and_what_follows_them(tokenizers):
    """A word is aligned once, whatever marks come behind it, and joined to them as the tokenizers would."""
    folder = os.environ["TOKENIZER_DIR"]
    pairing = alignment.TokenPairing(*(
        os.path.join(folder, name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)
    ))
    marks = [chr(c) for c in range(33, 127) if not chr(c).isalnum()] + ["\n", "²", "º", ".'"]
    texts = [f"rope{m} Größe{m}{m} it{m}s x{m}\nThe{m}1 ª{m}" for m in marks]
    for text, parts in zip(texts, pairing.align_texts(texts)):
        joined = ";".join(",".join(map(str, i)) + "|" + ",".join(map(str, j)) for i, j in groups(*tokens(text, tokenizers)))
        assert ";".join(part[0] for part in parts) == joined, text

    encoded, b = [], pairing.b
    pairing.b = SimpleNamespace(piece_to_id=b.piece_to_id, encode=lambda parts, **k: encoded.extend(parts) or b.encode(parts, **k))
    pairing("anchor")
    pairing("anchor, anchor; anchor.")
    assert sum("anchor" in part for part in encoded) == 1


def test_stretches_meet_wherever_both_end():
    draw = np.random.default_rng(5)
    for n in range(1, 200):
        ends = [np.unique(np.append(draw.integers(1, 2 * n + 1, n), 2 * n + 1)) for _ in range(2)]
        met = []
        for i, i_end, j, j_end, single in alignment.stretches(*ends):
            assert not single or list(ends[0][i:i_end]) == list(ends[1][j:j_end])
            met += list(ends[0][i:i_end]) if single else [ends[0][i_end - 1]]
        assert met == sorted(set(ends[0]) & set(ends[1]))
