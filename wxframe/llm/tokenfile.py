"""Token files compressed by grammar, with random access.

Documents are written in ascending doc_id order as blocks of token ids. Each
block is compressed by pair replacement: frequent pairs of neighbouring ids become
new symbols, round after round until no pair is frequent, and the block keeps the
rules. With the expanded length of each symbol, the ids of one document can be
decoded alone (``read_documents``).

File format: a Parquet dataset with one row per block.

==========  =============  =====================================================
part        int            sorted range of documents the block belongs to
block       int            place of the block in its range
before      long           ids in the range before the block
n_ids       long           ids in the block
doc_ids     array<long>    documents in order
symbols     binary         compressed sequence, little-endian unsigned 32-bit
ends        binary         end of each document in ``symbols``, 64-bit
rules       binary         pairs of symbols, 32-bit; the k-th defines FIRST_RULE + k
lengths     binary         number of ids each rule expands to, 32-bit
==========  =============  =====================================================
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from wxframe.llm.common import Memo, documents
from wxframe.session import new_location

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Symbols from here on are rules; all token ids must be smaller.
FIRST_RULE = 1 << 20
# Text bytes per block, about half a million ids.
BLOCK_BYTES = 3 << 20
# How often a pair must occur, and how often it must be replaced to earn its rule.
MIN_COUNT, MIN_USES = 8, 4
BINS = 1 << 20

# Lower-case Latin letters with at most one closing mark, which is split off.
MARKS = [".", ","]
PLAIN_WORD = "^(?P<letters>[a-zß-öø-ÿ]+)(?P<mark>[.,]?)$"

BLOCKS = ("part int, block int, before long, n_ids long, doc_ids array<long>, symbols binary, "
          "ends binary, rules binary, lengths binary")


def _bins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA77)
    return (mixed >> np.uint32(12)).astype(np.int64)


def _ranked_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Frequent pairs, rarest first, and the place in that list of each position's pair.

    Positions of rare pairs have -1. Counting hashed pairs first leaves few to be sorted.
    """
    bins = _bins(left, right)
    often = np.flatnonzero((np.bincount(bins, minlength=BINS) >= MIN_COUNT)[bins])
    pairs, found, counts = np.unique(left[often].astype(np.uint64) << np.uint64(32) | right[often],
                                     return_inverse=True, return_counts=True)
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] >= MIN_COUNT]
    rank = np.full(len(pairs), -1)
    rank[order] = np.arange(len(order))
    ranks = np.full(len(left), -1)
    ranks[often] = rank[found]
    return pairs[order], ranks


def _choose(ranks: np.ndarray) -> np.ndarray:
    """Positions to replace: no two touch, and the more frequent pair goes first.

    The choice depends on the pairs around a position only, so copies of a passage are
    replaced alike.
    """
    at = np.flatnonzero(ranks >= 0)
    # In a run of one repeated symbol, every other pair is left out.
    same = (np.diff(at, prepend=-2) == 1) & (np.diff(ranks[at], prepend=-2) == 0)
    start = np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))
    at = at[(np.arange(len(at)) - start) % 2 == 0]
    free = np.full(len(ranks) + 2, -1)  # one more place on either side
    free[at + 1] = ranks[at]
    chosen = []
    while len(at):
        top = (free[at + 1] > free[at]) & (free[at + 1] > free[at + 2])
        taken = at[top]
        chosen.append(taken)
        for near in (taken, taken + 1, taken + 2):
            free[near] = -1
        at = at[free[at + 1] >= 0]
    return np.sort(np.concatenate(chosen)) if chosen else at


def compress(tokens: np.ndarray, ends: np.ndarray):
    """Replace frequent pairs within documents until none is left.

    ``ends`` holds the end of each document in ``tokens``. Returns the symbols,
    the documents' ends among them, the rules (n x 2) and expanded lengths.
    """
    symbols = tokens.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[ends - 1] = True
    rules, lengths = [np.empty((0, 2), np.uint32)], np.ones(1, np.uint32)
    # A rare pair stays rare, so later rounds look only at frequent pairs and at
    # those that a replacement made.
    open_pairs = np.ones(len(symbols), bool)
    while True:
        inner = np.flatnonzero(open_pairs[:-1] & ~last[:-1])
        pairs, found = _ranked_pairs(symbols[inner], symbols[inner + 1])
        ranks = np.full(len(symbols), -1)
        ranks[inner] = found
        where = _choose(ranks)
        rule = ranks[where]
        used = np.bincount(rule, minlength=len(pairs)) >= MIN_USES
        where, rule = where[used[rule]], rule[used[rule]]
        if not len(where):
            break
        new = np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)],
                       1).astype(np.uint32)
        symbols[where] = FIRST_RULE + len(lengths) - 1 + (np.cumsum(used) - 1)[rule]
        size = lengths[np.where(new >= FIRST_RULE, new.astype(np.int64) - FIRST_RULE + 1, 0)].sum(1)
        rules.append(new)
        lengths = np.concatenate([lengths, size.astype(np.uint32)])
        last[where] |= last[where + 1]
        open_pairs = ranks >= 0
        open_pairs[where] = True
        before = where[where > 0] - 1
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        open_pairs[before[keep[before]]] = True
        open_pairs[before[~keep[before]] - 1] = True
        symbols, last, open_pairs = symbols[keep], last[keep], open_pairs[keep]
    return symbols, np.flatnonzero(last) + 1, np.concatenate(rules), lengths[1:]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Grammar:
    """Decodes any stretch of a block's symbols."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.ids = np.empty(self.starts[-1], np.uint32)
        for k, (left, right) in enumerate(rules.tolist()):
            at = self.starts[k]
            for symbol in (left, right):
                if symbol < FIRST_RULE:
                    self.ids[at] = symbol
                    at += 1
                else:
                    own = self.starts[symbol - FIRST_RULE], self.starts[symbol - FIRST_RULE + 1]
                    self.ids[at:at + own[1] - own[0]] = self.ids[own[0]:own[1]]
                    at += own[1] - own[0]

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """Number of token ids behind each symbol."""
        sizes = np.ones(len(symbols), np.int64)
        is_rule = symbols >= FIRST_RULE
        sizes[is_rule] = self.lengths[symbols[is_rule] - FIRST_RULE]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Token ids behind the symbols."""
        is_rule = symbols >= FIRST_RULE
        rule = np.where(is_rule, symbols.astype(np.int64) - FIRST_RULE, 0)
        if not is_rule.any():
            return symbols.copy()
        size = self.sizes(symbols)
        ends = np.cumsum(size)
        out = np.repeat(symbols, size)
        inside = np.repeat(is_rule, size)
        offset = np.arange(ends[-1]) - np.repeat(ends - size, size)
        out[inside] = self.ids[(np.repeat(self.starts[rule], size) + offset)[inside]]
        return out


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """The tokenizer, called once for each different word.

    The vocabulary's tokenizer drops white space and never joins across it, so
    a text's ids are its words' ids one after the other.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.get_vocab_size() > FIRST_RULE:
            raise ValueError("the vocabulary has too many ids for this format")
        # Lower-case letters have nothing to normalise and no inner borders.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(
            add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.memo = Memo(lambda word: self._packed([word])[0], 1 << 19)

    def _packed(self, words: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(coded.ids)}I", *coded.ids) for coded in
                self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _new(self, words: pa.Array) -> list[str]:
        known, older = self.memo, self.memo.older
        return [word for word in _strings(words) if word not in known and word not in older]

    def _learn(self, letters: pa.Array, others: pa.Array) -> None:
        """Encode the words that are new, those of letters as one text.

        Each of these gives one token that closes a word, which tells where its ids end.
        """
        new = self._new(others)
        self.memo.keep_all(zip(new, self._packed(new)))
        new = self._new(letters)
        if new:
            (coded,) = self.plain.encode_batch_fast([" ".join(new)], add_special_tokens=False)
            ids = np.array(coded.ids, "<u4")
            ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
            if len(ends) == len(new):
                stretches = map(slice, [0, *ends], ends)
                self.memo.keep_all(zip(new, map(ids.tobytes().__getitem__, stretches)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id, and the end of each text among them."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        coded = words.flatten().dictionary_encode()
        # Case and a closing mark don't change the ids of a word's letters, so each word is
        # two pieces: its letters (or all of it, if it is no plain word) and its mark.
        plain = pc.extract_regex(pc.utf8_lower(coded.dictionary), PLAIN_WORD)
        letters = pc.struct_field(plain, "letters")
        self._learn(pc.unique(letters.drop_null()), coded.dictionary.filter(letters.is_null()))
        letters = pc.coalesce(letters, coded.dictionary).dictionary_encode()
        marks = pc.index_in(pc.struct_field(plain, "mark"), pa.array(["", *MARKS])).fill_null(0)
        whole = _strings(letters.dictionary)
        packed = [self.memo[word] if word else b"" for word in whole]
        packed += [b"", *[self.memo[mark] for mark in MARKS], struct.pack("<I", END_ID)]
        sizes = np.array([len(p) // 4 for p in packed], np.int32)
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        first = letters.indices.to_numpy()
        second = marks.to_numpy() + np.int32(len(whole))
        word = coded.indices.to_numpy()
        stops = 2 * np.cumsum(words.value_lengths().to_numpy())
        order = np.insert(np.column_stack([first[word], second[word]]).ravel(), stops, len(packed) - 1)
        ids = _gather(np.frombuffer(b"".join(packed), "<u4"), starts[order], sizes[order])
        return ids, np.cumsum(sizes[order])[stops + np.arange(len(stops))]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Encode one sorted range into compressed blocks."""
    encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
    block = before = size = 0
    rows: list[pa.RecordBatch] = []

    def close() -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        tokens, ends = encoder.encode(table.column(1).chunk(0))
        symbols, ends, rules, lengths = compress(tokens, ends)
        row = {"part": part, "block": block, "before": before, "n_ids": len(tokens),
               "doc_ids": table.column(0).to_pylist(),
               "symbols": symbols.astype("<u4").tobytes(), "ends": ends.astype("<i8").tobytes(),
               "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
            ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            *[(n, pa.binary()) for n in list(row)[5:]]]))

    for batch in batches:
        # A batch may hold many blocks: it is cut where a block is full.
        filled = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)) + size
        while len(batch):
            full = int(np.searchsorted(filled, BLOCK_BYTES)) + 1
            rows.append(batch.slice(0, full))
            if full > len(batch):
                size = int(filled[-1])
                break
            done = close()
            yield done
            block, before = block + 1, before + done.column(3)[0].as_py()
            rows, batch, size = [], batch.slice(full), 0
            filled = filled[full:] - filled[full - 1]
    if rows:
        yield close()


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode the documents and write them to ``path`` in this module's format.

    Every row is one document, also repeated ones; rows without an id come
    first, and those with one id are ordered by a hash of their text. NULL and empty
    texts consist of the end id. Other columns are ignored.
    """
    order = ["doc_id", "_tie"]
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                           F.xxhash64("text").alias("_tie"))
               .repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie"))
    ordered.mapInArrow(lambda batches: _blocks(batches, tokenizer), BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before; ids_crc32 is taken of the
    ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per range, however many documents: the ids of the ranges before.
    ranges = blocks.groupBy("part").agg(F.max(F.col("before") + F.col("n_ids")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                grammar = Grammar(rules, np.frombuffer(row["lengths"], "<u4"))
                # All documents are wanted, so the block is expanded at once.
                symbols = np.frombuffer(row["symbols"], "<u4")
                ids = memoryview(grammar.expand(symbols).astype("<u4").tobytes())
                last = np.frombuffer(row["ends"], "<i8") - 1
                ends = np.cumsum(grammar.sizes(symbols))[last].tolist()
                out, start = [], 0
                for doc_id, end in zip(row["doc_ids"], ends):
                    out.append((row["part"], doc_id, row["before"] + start, end - start,
                                zlib.crc32(ids[4 * start:4 * end])))
                    start = end
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*out), [pa.int32(), *[pa.int64()] * 4])],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens",
                    "ids_crc32"))


def read_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Ids (array<int>) of chosen documents of a token file, without the end id.

    ``wanted`` has a doc_id column. Only the blocks that hold these documents are
    opened, and of their symbols only those documents' are expanded. Repeated
    documents give a row each; ids that the file lacks, and NULLs, give none.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    places = (blocks.select("part", "block", F.posexplode("doc_ids").alias("at", "doc_id"))
              .join(wanted.select("doc_id").distinct(), "doc_id")
              .groupBy("part", "block").agg(F.collect_list("at").alias("at")))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = Grammar(np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
                                  np.frombuffer(row["lengths"], "<u4"))
                symbols = np.frombuffer(row["symbols"], "<u4")
                ends = [0, *np.frombuffer(row["ends"], "<i8").tolist()]
                for at in sorted(row["at"]):
                    ids = grammar.expand(symbols[ends[at]:ends[at + 1]])[:-1]
                    yield pa.record_batch(
                        [pa.array([row["doc_ids"][at]]), pa.array([ids.astype(np.int32)],
                                                                  pa.list_(pa.int32()))],
                        names=["doc_id", "ids"])

    return (blocks.join(places, ["part", "block"]).select("doc_ids", "symbols", "ends", "rules", "lengths", "at")
            .mapInArrow(expand, "doc_id long, ids array<int>"))


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file and read it back."""
    path = new_location(spark, "tokens")
    write_tokens(documents(spark, data_dir), path, tokenizer_path())
    return read_tokens(spark, path)
