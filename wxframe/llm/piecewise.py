"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last seven bytes cuts a text into chunks: a chunk ends
where the hash is one less than a multiple of the block size. Cuts depend on
nearby bytes alone, so an edit changes only the chunks around it. Each chunk
is hashed to one character, and the characters in order are the signature. A
fingerprint holds the signatures at a block size and at twice that size:

    <block size>:<signature>:<signature at twice the size>

Two fingerprints are compared by the edit distance of signatures made at the
same block size, which exist when the sizes are equal or differ by a factor of
two. Signatures that share no run of ``MIN_RUN`` characters count as unrelated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.llm.common import documents, written

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW = 7
SMALLEST_BLOCK = 3
# Chunks aimed at; a signature has at most about twice as many characters.
CHUNKS = 64
MIN_RUN = 4


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Hash of the up to ``WINDOW`` bytes ending at each position (uint32)."""
    wide = data.astype(np.uint32)
    total = wide.copy()
    weighted = wide * np.uint32(WINDOW)
    mixed = wide.copy()
    for back in range(1, min(WINDOW, len(wide))):
        earlier = wide[:-back]
        total[back:] += earlier
        weighted[back:] += earlier * np.uint32(WINDOW - back)
        mixed[back:] ^= earlier << np.uint32(5 * back)
    return total + weighted + mixed


def _signature(data: bytes, cuts: np.ndarray) -> str:
    """One character per chunk; bytes after the last cut form a chunk too."""
    ends = cuts.tolist()
    if not ends or ends[-1] != len(data):
        ends.append(len(data))
    view, start, out = memoryview(data), 0, []
    for end in ends:
        out.append(ALPHABET[xxhash.xxh32_intdigest(view[start:end]) & 63])
        start = end
    return "".join(out)


def fingerprint_of(text: str | None) -> str:
    """Fingerprint of a whole text; NULL and empty texts give ``3::``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return f"{SMALLEST_BLOCK}::"
    rolled = rolling_hash(np.frombuffer(data, np.uint8))
    block = SMALLEST_BLOCK
    while block * CHUNKS < len(data):
        block *= 2
    # Positions that cut at a size also cut at half of it, so each step down
    # looks at the same hashes. Too few chunks: halve the size.
    while True:
        cuts = np.flatnonzero(rolled % np.uint32(block) == block - 1) + 1
        if len(cuts) >= CHUNKS // 2 or block == SMALLEST_BLOCK:
            break
        block //= 2
    double = cuts[rolled[cuts - 1] % np.uint32(2 * block) == 2 * block - 1]
    return f"{block}:{_signature(data, cuts)}:{_signature(data, double)}"


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence, a bit per character of ``a``."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_bits = full
    for c in b:
        hit = open_bits & where.get(c, 0)
        open_bits = ((open_bits + hit) | (open_bits - hit)) & full
    return len(a) - open_bits.bit_count()


def _likeness(a: str, b: str) -> float:
    """1 less the share of characters to insert or delete to turn a into b."""
    if a == b:
        return 1.0
    run = min(MIN_RUN, len(a), len(b))
    runs = {a[i:i + run] for i in range(len(a) - run + 1)}
    if not run or not any(b[i:i + run] in runs for i in range(len(b) - run + 1)):
        return 0.0
    return 2 * _common(a, b) / (len(a) + len(b))


def likeness(left: str, right: str) -> float:
    """Likeness of two fingerprints, from 0 (unrelated) to 1 (equal)."""
    if left == right:
        return 1.0
    (size_a, a, a2), (size_b, b, b2) = left.split(":"), right.split(":")
    size_a, size_b = int(size_a), int(size_b)
    if size_a == size_b:
        return max(_likeness(a, b), _likeness(a2, b2))
    if size_a == 2 * size_b:
        return _likeness(a, b2)
    if size_b == 2 * size_a:
        return _likeness(a2, b)
    return 0.0


def fingerprint(text: Column) -> Column:
    """Fingerprint column of a text column."""

    @F.arrow_udf("string")
    def piecewise(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t) for t in texts.to_pylist()], pa.string())

    return piecewise(text)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def _compare(text: str, own: str, following: str, other: str) -> tuple:
    """A document's result columns after doc_id, given the document that follows."""
    changed = edited(text, following)
    changed_print = own if changed == text else fingerprint_of(changed)
    digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
    return (len(text), digest, own, changed_print, likeness(own, changed_print),
            likeness(own, other))


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of an ascending range with the one before it.

    The first document's partner lies in another range, so its text is handed
    on (role ``first``), and so is the last one's (role ``last``).
    """
    part = TaskContext.get().partitionId()
    before = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            own = fingerprint_of(text)
            if before is None:
                rows.append((doc_id, *[None] * 6, part, "first", text))
            else:
                rows.append((doc_id, *_compare(text, own, *before), part, None, None))
            before = text, own
        yield _batch(rows)
    if before is not None:
        yield _batch([(None, *[None] * 6, part, "last", before[0])])


_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64()),
                    ("part", pa.int32()), ("role", pa.string()), ("text", pa.string())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_ARROW)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def edit_check(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited copy of it, and compare them.

    The edited copy has the last third of its characters replaced by the start
    of the next document in descending doc_id order (the highest id follows
    the lowest). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness to the edited copy) and near_next
    (likeness to the next document).

    Documents are sorted into ranges of doc_id, so texts move once; only the
    two texts at the ends of each range are looked at again. NULL texts count
    as empty. Rows without an id come after all others; repeated ids are
    neighbours in any order. A single document follows itself.
    """
    ranged = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    stored = written(ranged.mapInArrow(_compare_sorted,
                                       f"{RESULT}, part int, role string, text string"),
                     "piecewise")
    lasts = stored.where("role = 'last'")
    # One row per range: which range comes before it.
    order = Window.orderBy("part")
    before = (lasts.select("part").withColumn("before", F.lag("part").over(order))
              .withColumn("before", F.coalesce("before", F.max("part").over(
                  order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))))

    @F.arrow_udf(RESULT.partition(", ")[2])
    def compare(texts: pa.Array, following: pa.Array) -> pa.Array:
        rows = [(None, *_compare(a, fingerprint_of(a), b, fingerprint_of(b)), None, None, None)
                for a, b in zip(texts.to_pylist(), following.to_pylist())]
        return _batch(rows).select(_ARROW.names[1:7]).to_struct_array()

    ends = (stored.where("role = 'first'").select("doc_id", "part", "text").join(before, "part")
            .join(lasts.select(F.col("part").alias("before"), F.col("text").alias("following")),
                  "before")
            .select("doc_id", compare("text", "following").alias("r")).select("doc_id", "r.*"))
    return stored.where("role is null").select(*ends.columns).union(ends)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, of edited copies, and their likeness."""
    return edit_check(documents(spark, data_dir))
