"""Byte-pair encoding against the reference tokenizer, and exact round trips."""

import os
import random

import numpy as np
import tiktoken

from helpers_llm import frame, prose
from tillroll.llm import byte_bpe
from tillroll.llm.token_totals import PIECES, read_ranks

ODD = ["", " ", "  a", "a  b ", "a \n\n b\t c", "don't 'S 12 ½ 漢字 🙂🙂", "\x00\x1f\x85 x", "-" * 3000, " \n" * 700 + "z", "é" * 999]


def coder():
    return byte_bpe.ByteCoder(read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_those_of_plain_rank_merging(spark):
    rng = random.Random(1)
    ranks = read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + ["".join(rng.choices("ab-= .\n\t'sé0🙂", k=rng.randint(1, 40))) for _ in range(2000)]
    texts += [b"".join(rng.choices(list(ranks), k=5)).decode("utf-8", "replace") for _ in range(2000)]
    one = byte_bpe.ByteCoder(ranks)
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(frame(spark, list(enumerate(texts)) + [(None, None)]), one), one).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.doc_id] if r.doc_id is not None else ""
        assert r.ids == plain.encode_ordinary(text) and bytes(r.data).decode() == text


def test_offsets_point_at_characters_even_when_tokens_split_them(spark):
    text = "a 漢字🙂b é " + prose(random.Random(2), 9)
    one = coder()
    row = byte_bpe.encode_texts(frame(spark, [(1, text)]), one, offsets=True).first()
    assert row.starts[0] == 0 and row.starts == sorted(row.starts) and len(row.starts) == len(row.ids)
    for i, start in enumerate(row.starts):
        if i and start != row.starts[i - 1]:
            assert one.decode(np.array(row.ids[:i]))[0].tobytes().decode("utf-8", "ignore") == text[:start]


def test_odd_lists_of_tokens_decode(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64, None, -5, 10**9, 64]), (None, [64])], "doc_id long, ids array<int>")
    got = [bytes(r.data) for r in byte_bpe.decode_tokens(rows, coder()).collect()]
    assert got[0] == got[1] == b"" and got[2] == 2 * got[3] and len(got[3]) == 1


def test_the_store_of_known_words_may_overflow(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MOST_KEPT", 3)
    one, text = coder(), prose(random.Random(3), 50)
    assert one.decode(one.encode(text))[0].tobytes().decode() == text and len(one.spaced) <= 3


def test_no_documents(spark):
    assert byte_bpe.encode_texts(frame(spark, [(1, "a")]).limit(0), coder(), offsets=True).count() == 0
