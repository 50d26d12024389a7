"""Byte-level BPE encoding and decoding in linear time.

Merging pairs by rank again and again takes quadratic time on long pieces.
This encoder walks a piece once instead. An Aho-Corasick automaton over the
vocabulary gives the longest token at every position (bytes are mapped to
Latin-1 characters, one each, because the automaton works on strings). The
walk takes the longest token, steps back to shorter ones where a token does not
fit its left neighbour, and never visits a dead end twice.

Two adjacent tokens fit when merging their joined bytes by rank gives the same
two tokens; a sequence whose neighbours all fit is exactly what merging the
whole piece gives. The answers are memoised, as are whole pieces.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.common import Memo, documents

# Where the public vocabulary's pre-tokenizer splits a text.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Pieces longer than this are encoded afresh each time, to bound the cache.
LONGEST_KEPT = 64


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until none is left.

    Quadratic; used only on the joined bytes of two tokens.
    """
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks) + 1), i)
                       for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank > len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pieces = regex.compile(pattern).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.fits = Memo(self._fits, 1 << 18)
        self.packed = Memo(self._packed, 1 << 17)
        # The automaton reads pieces backwards: a match then ends where the
        # token starts, and the longest match comes first.
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token[::-1].decode("latin-1"), len(token))
        self.automaton.make_automaton()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank)
                        for token, rank in (line.split() for line in lines if line.strip())})

    def _fits(self, pair: tuple[int, int]) -> bool:
        left, right = pair
        if left < 0:  # the first token of a piece only has to survive by itself
            return merge_by_rank(self.bytes_of[right], self.ranks) == [right]
        joined = self.bytes_of[left] + self.bytes_of[right]
        return merge_by_rank(joined, self.ranks) == [left, right]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size = len(piece)
        longest = [0] * size
        for end, length in self.automaton.iter(piece[::-1].decode("latin-1")):
            start = size - 1 - end
            if length > longest[start]:
                longest[start] = length
        dead = bytearray(size + 1)
        tokens, starts = [], []
        at, length = 0, longest[0]
        while at < size:
            left = tokens[-1] if tokens else -1
            while length:
                token = self.ranks.get(piece[at:at + length])
                if token is not None and not dead[at + length] and self.fits[left, token]:
                    break
                length -= 1
            if length:
                tokens.append(token)
                starts.append(at)
                at += length
                length = longest[at] if at < size else 0
            else:  # no token continues from here: shorten the one before
                dead[at] = 1
                tokens.pop()
                before = starts.pop()
                at, length = before, at - before - 1
        return tokens

    def _packed(self, piece: str) -> bytes:
        return np.array(self.encode_piece(piece.encode()), "<u4").tobytes()

    def encode_packed(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        kept, long = self.packed, LONGEST_KEPT
        return b"".join([kept[p] if len(p) <= long else self._packed(p)
                         for p in self.pieces(text)])

    def decode_packed(self, packed: bytes) -> bytes:
        """The UTF-8 bytes behind packed ids."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def _shared(path: str) -> ByteBpe:
    """One encoder per Python worker and vocabulary."""
    return ByteBpe.from_file(path)


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode(text: Column, vocabulary: str) -> Column:
    """Packed ids (binary) of a text column; NULL counts as the empty text.

    ``vocabulary`` is a rank file that every executor can open.
    """

    @F.arrow_udf("binary")
    def packed_ids(texts: pa.Array) -> pa.Array:
        bpe = _shared(vocabulary)
        return pa.array([bpe.encode_packed(t or "") for t in texts.to_pylist()], pa.binary())

    return packed_ids(text)


def decode(packed: Column, vocabulary: str) -> Column:
    """UTF-8 bytes (binary) of a column of packed ids; NULL stays NULL."""

    @F.arrow_udf("binary")
    def text_bytes(ids: pa.Array) -> pa.Array:
        bpe = _shared(vocabulary)
        return pa.array([None if i is None else bpe.decode_packed(i) for i in ids.to_pylist()],
                        pa.binary())

    return text_bytes(packed)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens and digests of the ids and the decoded text.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded bytes). Both directions
    run in one pass, so the ids never leave the task. Every row gives one row,
    repeated rows and NULL ids included; NULL texts count as empty, with no
    tokens. Other columns are ignored.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        bpe = _shared(vocabulary)
        counts, ids, decoded = [], [], []
        for text in texts.to_pylist():
            packed = bpe.encode_packed(text or "")
            counts.append(len(packed) // 4)
            ids.append(hashlib.sha256(packed).hexdigest())
            decoded.append(hashlib.sha256(bpe.decode_packed(packed)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
             pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("digest")).select("doc_id", "digest.*")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text of the documents table."""
    return token_digests(documents(spark, data_dir), vocabulary_path())
