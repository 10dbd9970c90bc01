import os
import random

import corpora
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from clickflow.llm import token_counts
from clickflow.llm.token_counts import SPACE, UnigramCounter


def reference(pieces):
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    return lambda text: len(tokenizer.encode(SPACE + text.replace(" ", SPACE), add_special_tokens=False).ids) if text else 0


def test_counts_match_the_tokenizer_with_ties(spark):
    """Few letters and few scores give many ties, also across spaces."""
    draw = random.Random(3)
    for crossing in (False, True):
        pieces = {"<unk>": -9.0} | {f"<0x{i:02X}>": -9.0 for i in range(256)} | {"a": -3.0, "b": -2.0, SPACE: -2.0}
        for _ in range(25):
            word = "".join(draw.choices("abc", k=draw.randint(2, 4)))
            pieces[draw.choice(["", SPACE]) + word] = float(-draw.randint(2, 5))
        if crossing:
            pieces |= {f"a{SPACE}b": -2.0, f"b{SPACE}": -3.0}
        count, expected = UnigramCounter(list(pieces.items())), reference(list(pieces.items()))
        for _ in range(500):
            text = "".join(draw.choices("abc é中", weights=[6, 6, 3, 3, 1, 1], k=draw.randint(0, 25)))
            assert count(text) == expected(text), text


def stored_vocabulary():
    """The stored pieces, and those with the unknown and byte pieces that the tokenizer asks for."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    least = min(score for _, score in pieces)
    return pieces, [("<unk>", least), *((f"<0x{i:02X}>", least) for i in range(256)), *pieces]


def test_spelled_out_control_pieces_are_plain_text():
    pieces, whole = stored_vocabulary()
    count, expected = UnigramCounter(pieces), reference(whole)
    for text in ("word<s>word", "<s>struck</s> out", "a</s>"):
        assert count(text) == expected(text)
    assert count("word<s>word") > count("word") + 2


def test_documents_match_the_tokenizer(spark):
    expected = reference(stored_vocabulary()[1])
    docs = corpora.odd_docs(spark)
    for text, n in docs.select("text", token_counts.token_count(F.col("text"))).collect():
        assert n == (expected(text) if text else 0)
    assert corpora.no_docs(spark).select(token_counts.token_count(F.col("text"))).count() == 0
