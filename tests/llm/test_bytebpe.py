"""Byte-level BPE against the tiktoken library and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from wxframe.llm import bytebpe as bb

ODD_TEXTS = ["", " ", "\n\n \t x", "hello world's  end", "  leading", "été año über ß", "🙂🙂 ok",
             "12345678901234567890", "a" * 5000, "ab" * 3000, "%%%&&& !!!", "<|endoftext|>",
             "don't we'll", "  x", "\x00\x01"]


@pytest.fixture(scope="module")
def bpe():
    return bb.ByteBpe.from_file(bb.vocabulary_path())


@pytest.fixture(scope="module")
def expected(bpe):
    return tiktoken.Encoding("check", pat_str=bb.SPLIT_PATTERN, mergeable_ranks=bpe.ranks,
                             special_tokens={}).encode_ordinary


def ids(bpe, text):
    return np.frombuffer(bpe.encode_packed(text), "<u4").tolist()


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts(bpe, expected, text):
    assert ids(bpe, text) == expected(text)
    assert bpe.decode_packed(bpe.encode_packed(text)) == text.encode()


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60),
                 st.text(alphabet="abenotshéñ' \n", max_size=120)))
def test_any_text(bpe, expected, text):
    assert ids(bpe, text) == expected(text)


def test_small_vocabulary_with_unreachable_tokens():
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"bc", b"abc", b"aa", b"cab", b"bcab"]
    ranks = {t: i for i, t in enumerate(tokens)}
    own = bb.ByteBpe(ranks, r"\S+|\s+")
    theirs = tiktoken.Encoding("small", pat_str=r"\S+|\s+", mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(list("abc"), rng.integers(1, 14)))
        assert ids(own, text) == theirs(text), text


def test_digests(spark, bpe, expected):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "x"), (0, None), (0, None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows],
                                 "doc_id long, text string, n_tokens int").repartition(3)
    got = bb.token_digests(docs, bb.vocabulary_path())
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    want = []
    for doc_id, text in rows:
        packed = np.array(expected(text or ""), "<u4").tobytes()
        want.append((doc_id, len(packed) // 4, hashlib.sha256(packed).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.collect())
    assert bb.token_digests(docs.limit(0), bb.vocabulary_path()).count() == 0


def test_encode_and_decode_columns(spark):
    path = bb.vocabulary_path()
    docs = spark.createDataFrame([("a été",), (None,)], "text string")
    packed = docs.select("text", bb.encode(docs.text, path).alias("ids"))
    back = packed.select("text", bb.decode(packed.ids, path).cast("string").alias("back"))
    assert sorted(map(tuple, back.collect()), key=str) == [("a été", "a été"), (None, "")]
