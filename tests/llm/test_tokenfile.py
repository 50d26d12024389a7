"""Token files: exact round trips against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from wxframe.llm import tokenfile as tf


def test_grammar_round_trip(monkeypatch):
    monkeypatch.setattr(tf, "MIN_COUNT", 2)
    rng = np.random.default_rng(4)
    for alphabet, size in [(1, 50), (2, 400), (9, 5000), (3, 1)]:
        docs = [np.append(rng.integers(2, 2 + alphabet, rng.integers(0, size)), 1)
                for _ in range(20)]
        tokens = np.concatenate(docs).astype(np.uint32)
        symbols, ends, rules, lengths = tf.compress(tokens, np.cumsum([len(d) for d in docs]))
        assert len(ends) == len(docs) and len(rules) == len(lengths)
        grammar = tf.Grammar(rules, lengths)
        assert (grammar.expand(symbols) == tokens).all()
        for k, doc in enumerate(docs):  # each document alone
            own = symbols[ends[k - 1] if k else 0:ends[k]]
            assert (grammar.expand(own) == doc).all()
        if size > 100:
            assert len(symbols) < 0.8 * len(tokens)


def test_files_hold_all_ids_in_order(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    syllables = ["the", "Été", "ñando", "it's", "1234", "<|endoftext|>", "🙂", "x́y", " ", "!?"]
    texts = [None, "", "  ", "\n\t", "word " * 3000, "é", "\x1c\x1d a"]
    texts += ["".join(rng.choice(syllables) + rng.choice(["", " ", "\n", " "])
                      for _ in range(rng.randint(1, 200))) for _ in range(80)]
    rows = [(i * 7 - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, start int")
    path = str(tmp_path / "tokens")
    tf.write_tokens(docs.repartition(5), path, tf.tokenizer_path())
    got = {r.doc_id: r for r in tf.read_tokens(spark, path).collect()}
    tokenizer = Tokenizer.from_file(tf.tokenizer_path())
    tokenizer.encode_special_tokens = True
    start = 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want = (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert tuple(got[doc_id]) == want, repr(text)[:60]
        start += len(ids)


def test_repeated_and_missing_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b"), (None, None)],
                                 "doc_id long, text string")
    for name, df, count in (("four", docs, 4), ("none", docs.limit(0), 0)):
        path = str(tmp_path / name)
        tf.write_tokens(df, path, tf.tokenizer_path())
        got = tf.read_tokens(spark, path).collect()
        assert len(got) == count
        assert sorted(r.start for r in got) == [0, 1, 3, 5][:count] or sorted(
            r.start for r in got) == [0, 2, 3, 5][:count]


def test_copies_shrink_to_a_symbol_each():
    rng = np.random.default_rng(8)
    text = np.append(rng.integers(2, 40_000, 5000), 1).astype(np.uint32)
    symbols, ends, rules, lengths = tf.compress(np.tile(text, 60), 5001 * np.arange(1, 61))
    assert len(symbols) == 60 and ends.tolist() == list(range(1, 61))
    assert (tf.Grammar(rules, lengths).expand(symbols[:1]) == text).all()


def test_chosen_documents_are_read_alone(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    texts = {i: " ".join(rng.choices(["one", "two", "three", "zwölf,", "x2"], k=rng.randrange(80)))
             for i in range(300)}
    docs = spark.createDataFrame([*texts.items(), (7, texts[7])], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    tf.write_tokens(docs, path, tf.tokenizer_path())
    wanted = spark.createDataFrame([(7,), (250,), (999,), (None,), (250,)], "doc_id long")
    got = sorted((r.doc_id, r.ids) for r in tf.read_documents(spark, path, wanted).collect())
    tokenizer = Tokenizer.from_file(tf.tokenizer_path())
    assert got == [(i, tokenizer.encode(texts[i], add_special_tokens=False).ids) for i in (7, 7, 250)]


def test_blocks_end_where_they_are_full(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(tf, "BLOCK_BYTES", 100)
    monkeypatch.setattr(tf.TaskContext, "get", lambda: tf.TaskContext)
    monkeypatch.setattr(tf.TaskContext, "partitionId", lambda: 4)
    texts = ["word " * n for n in (5, 30, 0, 8, 8, 8, 1, 50, 2)] + [None]
    batch = pa.record_batch([pa.array(range(10)), pa.array(texts)], names=["doc_id", "text"])
    rows = [r for b in tf._blocks(iter([batch.slice(0, 4), batch.slice(4)]), tf.tokenizer_path())
            for r in b.to_pylist()]
    assert [r["doc_ids"] for r in rows] == [[0, 1], [2, 3, 4, 5], [6, 7], [8, 9]]
    assert [r["before"] for r in rows] == [0, 37, 65, 118]
    assert [r["part"] for r in rows] == [4] * 4
