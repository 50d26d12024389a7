import hashlib
import random

import pytest
import sentencepiece

from wxframe.llm import piecebpe

# Made-up text: odd characters, runs and marks that look like the model's own.
ODD = ["", " ", "   ", "x" * 3000, " " * 1000 + "a" + " " * 37, "ab" * 999, "\x00", "▁", "▁▁ a▁",
       "\U0001F600\U0001F468‍", "a\n\n b\r\n", "é ́", "中文字符 测试", "<s></s><unk>",
       "<0x0A>", "￾﷐", "x².²y 1½a", "one two  three\n\tfour,five.six"]


@pytest.fixture(scope="module")
def bpe():
    return piecebpe.PieceBpe(piecebpe.model_path())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piecebpe.model_path())


def ids_of(bpe, text):
    return list(memoryview(bpe.encode_packed(text)).cast("I"))


def random_texts(count, size):
    rng = random.Random(5)
    letters = " ▁ab\n.,theéing1中😀²"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, size)))
            for _ in range(count)]


def test_ids_and_text_equal_the_librarys(bpe, library):
    for text in ODD + random_texts(3000, 40):
        want = library.encode(text)
        assert ids_of(bpe, text) == want, repr(text)
        assert bpe.decode(want) == library.decode(want), repr(text)


def test_ids_equal_merging_the_whole_text(bpe):
    for text in random_texts(300, 25):
        text = "".join(c for c in text.replace(" ", "▁") if c in bpe.ids)
        assert bpe.encode_known(text) == [bpe.ids[p] for p in bpe.merge(text)]


def test_any_ids_decode_as_in_the_library(bpe, library):
    rng = random.Random(6)
    for _ in range(3000):  # bytes that are no UTF-8 and ids without text among them
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(1, 32000), 28705, 259, 1])
               for _ in range(rng.randrange(7))]
        assert bpe.decode(ids) == library.decode(ids), ids


def test_tables_with_nulls_and_repeated_rows(spark, library):
    texts = [None, "", "Hello  wörld", "Hello  wörld", "tab\tand\nline " * 500]
    rows = [(None if i == 2 else i // 2, t, 9) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(2)
    got = piecebpe.token_digests(docs, piecebpe.model_path())
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "")
        want.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or "")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    back = docs.select("text", piecebpe.decode(piecebpe.encode(
        docs.text, piecebpe.model_path()), piecebpe.model_path()).alias("back"))
    assert all(r.back == (r.text or "") for r in back.collect())
    assert piecebpe.token_digests(docs.where("false"), piecebpe.model_path()).count() == 0
