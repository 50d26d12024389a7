"""SentencePiece encoding and decoding in linear time, for merge-type models.

The model merges the best-scored pair of neighbours, leftmost first, until none
is left. This encoder finds the same pieces in one walk. An Aho-Corasick automaton
gives the longest piece at every position; the walk takes it, steps back to
shorter ones where a piece does not fit its left neighbour, and marks positions
from which nothing fits in a bitfield, so that it never tries them twice.

Two neighbouring pieces fit when merging their joined text afresh gives the same
two pieces. If all neighbours of a sequence fit, merging the whole text cannot join
across any of their borders, so the sequence is exactly the model's own.

Characters that the model doesn't know never merge; they are written as bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.common import Memo, documents

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # the model writes a space as this character
# Chunks longer than this are encoded afresh each time, to bound the cache.
LONGEST_KEPT = 64


class PieceBpe:
    """Encoder and decoder for one model file.

    Models that change the text before encoding it are refused, as are those
    without bytes for unknown characters.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("only models that keep the text as it is are supported")
        every = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in every]
        self.byte_ids = {int(names[i], 16): i for i in every if model.is_byte(i)
                         for names[i] in [names[i][1:-1]]}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no pieces for bytes")
        special = {i for i in every if model.is_control(i) or model.is_unknown(i)}
        self.byte_of = {i: byte for byte, i in self.byte_ids.items()}
        self.ids = {names[i]: i for i in every if i not in special and i not in self.byte_of}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.texts = [None if i in self.byte_of else "" if i in special
                      else names[i].replace(SPACE, " ") for i in every]
        self.decimals = [str(i) for i in every]
        automaton = ahocorasick.Automaton()
        for piece in self.ids:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        self.matches = automaton.iter_long
        self.widest = max(map(len, self.ids))
        # The longest shorter piece that each piece begins with.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1)
                                     if piece[:n] in self.ids), "") for piece in self.ids}
        self.known = re.compile(f"[{re.escape(''.join({c for p in self.ids for c in p}))}]+|.",
                                re.DOTALL).findall
        # Where no piece has both letters and other characters, nothing merges across
        # the border between them, nor across one before a space.
        letters = re.escape("".join({c for p in self.ids for c in p if c.isalpha()}))
        chunk = (f"{SPACE}*[{letters}]+|{SPACE}*[^{letters}{SPACE}]+|{SPACE}+")
        apart = all(re.fullmatch(chunk, piece) for piece in self.ids)
        self.chunks = re.compile(chunk if apart else ".+", re.DOTALL).findall
        self.fits = Memo(self._fits, 1 << 18)
        self.packed = Memo(self._packed, 1 << 18)

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored pair, leftmost first, until none is left.

        Quadratic; used only on the joined text of two pieces.
        """
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.score]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, pair: tuple[str, str]) -> bool:
        return self.merge("".join(pair)) == [piece for piece in pair if piece]

    def encode_known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the model."""
        size, widest = len(text), self.widest
        matches, fits, shorter = self.matches, self.fits, self.shorter
        failed = None  # bitfield of positions from which nothing fits
        pieces, left, at = [], "", 0
        for _, piece in matches(text[:widest]):
            break
        while at < size:
            while piece:
                end = at + len(piece)
                if fits[left, piece] and not (failed and failed[end >> 3] >> (end & 7) & 1):
                    break
                piece = shorter[piece]
            if piece:
                pieces.append(piece)
                left, at = piece, end
                for _, piece in matches(text[at:at + widest]):
                    break  # every character is a piece, so the first match starts here
            else:  # shorten the piece before
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(left)
                piece = shorter[pieces.pop()]
                left = pieces[-1] if pieces else ""
        return [self.ids[piece] for piece in pieces]

    def _packed(self, chunk: str) -> bytes:
        ids = []
        for run in self.known(chunk):
            if run[0] in self.ids:
                ids += self.encode_known(run)
            else:
                ids += [self.byte_ids[byte] for byte in run.encode()]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_packed(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        kept = self.packed
        return b"".join([kept[c] if len(c) <= LONGEST_KEPT else self._packed(c)
                         for c in self.chunks(SPACE + text.replace(" ", SPACE))])

    def decode(self, ids: list[int]) -> str:
        """The text behind ids; bytes that are no UTF-8 become U+FFFD, one each."""
        parts = [self.texts[i] for i in ids]
        if None in parts:
            parts = []
            for is_byte, run in groupby(ids, self.byte_of.__contains__):
                parts += [_characters(bytes(self.byte_of[i] for i in run))] if is_byte else [
                    self.texts[i] for i in run]
        return "".join(parts).removeprefix(" ") if self._starts_with_space(ids) else "".join(parts)

    def _starts_with_space(self, ids: list[int]) -> bool:
        """Whether the text begins with the space that encoding puts before it."""
        first = next((self.texts[i] for i in ids if self.texts[i] != ""), None)
        return bool(first) and first[0] == " "


def _characters(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError as error:
        return (data[:error.start].decode() + "�" + _characters(data[error.start + 1:]))


@lru_cache(maxsize=2)
def _shared(path: str) -> PieceBpe:
    """One encoder per Python worker and model."""
    return PieceBpe(path)


def model_path(folder: str | None = None) -> str:
    """Path of the model in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(text: Column, model: str) -> Column:
    """Ids (array<int>) of a text column; NULL counts as the empty text.

    ``model`` is a model file that every executor can open.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = _shared(model)
        packed = [bpe.encode_packed(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *[len(p) // 4 for p in packed]])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
            np.frombuffer(b"".join(packed), "<i4")))

    return ids(text)


def decode(ids: Column, model: str) -> Column:
    """Text behind a column of ids (array<int>); NULL stays NULL."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        bpe = _shared(model)
        return pa.array([None if r is None else bpe.decode(r) for r in rows.to_pylist()],
                        pa.string())

    return texts(ids)


def token_digests(docs: DataFrame, model: str) -> DataFrame:
    """Per document: number of ids and digests of the ids and of the decoded text.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8). Both directions run in one pass,
    so ids never leave the task. Every row gives one row, repeated rows and NULL
    ids included; NULL texts count as empty, with no tokens. Other columns are
    ignored.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        bpe = _shared(model)
        rows = []
        for text in texts.to_pylist():
            ids = np.frombuffer(bpe.encode_packed(text or ""), "<u4").tolist()
            listed = ",".join([bpe.decimals[i] for i in ids])
            rows.append({"n_tokens": len(ids),
                         "ids_sha256": hashlib.sha256(listed.encode()).hexdigest(),
                         "decoded_sha256": hashlib.sha256(bpe.decode(ids).encode()).hexdigest()})
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                                         ("decoded_sha256", pa.string())]))

    return docs.select("doc_id", digests("text").alias("digest")).select("doc_id", "digest.*")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text of the documents table."""
    return token_digests(documents(spark, data_dir), model_path())
