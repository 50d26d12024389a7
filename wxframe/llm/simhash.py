"""SimHash near-duplicate detection with vantage-point trees.

Each text becomes a 64-bit fingerprint; documents whose fingerprints differ
in few bits are linked, and linked documents form groups.

1. Equal fingerprints collapse to one point before anything else, so a text
   copied a billion times costs one point in the search.
2. A vantage-point tree over a bounded sample of points cuts the Hamming space
   into shards. At each node a point goes inside when its distance to the
   vantage point is at most the radius, else outside. By the triangle
   inequality two points within ``max_bits`` differ by at most ``max_bits`` in
   that distance, so points just outside the radius go to both sides and
   every close pair meets in at least one shard.
3. Each shard is searched by the same rule down to small buckets, which are
   compared in full. A shard reports a spanning forest (at most one edge per
   point), never all pairs.
4. The forests are joined into groups with distributed star contraction.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.common import documents, row_key, written

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Points per shard aimed at, and points sampled to place the shards.
SHARD_POINTS = 20_000
SAMPLE_POINTS = 1 << 15
# Points compared with each other directly.
BUCKET = 256
# Shingles hashed at once, which bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint_of(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    size = min(shingle, len(tokens))
    total = len(tokens) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        count = min(CHUNK, total - start)
        part = tokens[start:start + count + size - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(HASH_SEED)),
                             np.uint64, count)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer column."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (fingerprint_of(t, shingle) for t in texts.cast(pa.binary()).to_pylist())
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return simhash(text)


def fingerprint_text(fp: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def _distance(points: np.ndarray, other) -> np.ndarray:
    return np.bitwise_count(points ^ other).astype(np.int16)


def _split(points: np.ndarray, max_bits: int, tries: int = 4):
    """A vantage point and radius that share out ``points``, or None.

    Of a few candidate vantage points the one whose split repeats the fewest
    points wins. None means that no candidate shrinks the larger side.
    """
    best = None
    for pick in range(tries):
        vantage = points[(pick * 2 + 1) * len(points) // (2 * tries)]
        far = _distance(points, vantage)
        radius = int(np.median(far))
        for r in (radius - 1, radius):
            inside, outside = int((far <= r + max_bits).sum()), int((far > r).sum())
            cost = inside * inside + outside * outside
            if max(inside, outside) < 0.9 * len(points) and (best is None or cost < best[0]):
                best = cost, vantage, r
    return best and best[1:]


def build_tree(sample: np.ndarray, total: int, max_bits: int = MAX_BITS,
               shard_points: int = SHARD_POINTS):
    """Nested (vantage, radius, inside, outside) nodes with shard numbers as leaves."""
    per_sample = max(1.0, total / max(1, len(sample)))
    shards = iter(range(1 << 30))

    def grow(points: np.ndarray):
        if len(points) * per_sample <= shard_points or len(points) < 16:
            return next(shards)
        cut = _split(points, max_bits)
        if cut is None:
            return next(shards)
        far = _distance(points, cut[0])
        return (*cut, grow(points[far <= cut[1] + max_bits]), grow(points[far > cut[1]]))

    return grow(np.asarray(sample, np.uint64))


def shards_of(points: np.ndarray, tree, max_bits: int = MAX_BITS):
    """Yield (shard, indexes of the points that belong to it)."""
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if not isinstance(node, tuple):
            yield node, rows
            continue
        vantage, radius, inside, outside = node
        far = _distance(points[rows], vantage)
        todo += [(inside, rows[far <= radius + max_bits]), (outside, rows[far > radius])]


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` points over the given edges."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        differ = a != b
        if not differ.any():
            return root
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up


def link_points(points: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For distinct points, the index of each one's group representative."""
    lefts, rights = [], []

    def compare(rows: np.ndarray, others: np.ndarray) -> None:
        a, b = np.nonzero(np.bitwise_count(points[rows][:, None] ^ points[others]) <= max_bits)
        both = np.concatenate([rows, others])
        keep = _roots(len(both), a, b + len(rows))
        linked = keep != np.arange(len(both))
        lefts.append(both[linked])
        rights.append(both[keep[linked]])

    todo = [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        cut = _split(points[rows], max_bits) if len(rows) > BUCKET else None
        if cut is not None:
            far = _distance(points[rows], cut[0])
            todo += [rows[far <= cut[1] + max_bits], rows[far > cut[1]]]
            continue
        for start in range(0, len(rows), BUCKET):  # one block, unless nothing splits the points
            for other in range(start, len(rows), BUCKET):
                compare(rows[start:start + BUCKET], rows[other:other + BUCKET])
    none = np.empty(0, np.int64)
    return _roots(len(points), np.concatenate([*lefts, none]), np.concatenate([*rights, none]))


def _forest(points: DataFrame, max_bits: int) -> DataFrame:
    """Edges (node, root) that connect all points within ``max_bits``."""
    total = points.count()
    share = max(1, total // SAMPLE_POINTS)
    rows = (points.where(F.pmod(F.xxhash64("fp", F.lit(1)), F.lit(share)) == 0)
            .orderBy(F.xxhash64("fp")).limit(2 * SAMPLE_POINTS).collect())
    sample = np.array([r[0] for r in rows], np.int64).view(np.uint64)
    tree = build_tree(sample, total, max_bits)

    @F.arrow_udf("array<int>")
    def place(fps: pa.Array) -> pa.Array:
        at = fps.to_numpy(zero_copy_only=False).view(np.uint64)
        found = list(shards_of(at, tree, max_bits))
        row = np.concatenate([r for _, r in found])
        shard = np.concatenate([np.full(len(r), s, np.int32) for s, r in found])
        ends = np.cumsum(np.bincount(row, minlength=len(at)))
        return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32),
                                        shard[np.argsort(row, kind="stable")])

    def search(table: pa.Table) -> pa.Table:
        at = table.column("fp").to_numpy().view(np.uint64)
        root = link_points(at, max_bits)
        linked = root != np.arange(len(at))
        return pa.table({"node": at[linked].view(np.int64), "root": at[root[linked]].view(np.int64)})

    return (points.select("fp", F.explode(place("fp")).alias("shard"))
            .groupBy("shard").applyInArrow(search, "node long, root long"))


def star_components(edges: DataFrame) -> DataFrame:
    """Contract (node, root) edges until each node points at its group's root.

    Each round points every neighbour at the smallest node known nearby, first
    among larger neighbours, then among smaller ones. Rounds grow with the
    logarithm of the longest chain. Every round is stored, so a lost executor
    costs one round, and only a count and a checksum reach the driver.
    """

    def nearest(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy("node").agg(F.min("root").alias("low"))
        return pairs.join(low, "node")

    def state(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
                     .first())

    edges = written(edges.where("node != root").distinct(), "simhash-edges")
    before = state(edges)
    while before[0]:
        both = edges.select("node", "root").union(edges.select("root", "node"))
        large = (nearest(both).where("root > node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")))
        small = nearest(large.distinct())
        edges = written(small.select(F.when(F.col("root") == F.col("low"), F.col("node"))
                                     .otherwise(F.col("root")).alias("node"),
                                     F.col("low").alias("root")).distinct(), "simhash-edges")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges


def near_roots(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns fp and root: equal roots mean one group of near copies.

    ``points`` holds each fingerprint (column fp) once.
    """
    roots = star_components(_forest(points, max_bits))
    return (points.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
            .select("fp", F.coalesce("root", "fp").alias("root")))


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (hexadecimal) and component_id.

    Every input row gives one row, repeated rows included. NULL, empty and
    blank texts have fingerprint zero and are linked like any other; texts
    shorter than a shingle are hashed as a whole. component_id is the smallest
    doc_id reachable over links, NULL if no document of the group has an id.
    Other columns are ignored.
    """
    prints = written(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")),
                     "simhash-fingerprints")
    points = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    rooted = points.join(near_roots(points.select("fp"), max_bits), "fp")
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fp", "component_id")
    return (prints.join(groups, "fp")
            .select("doc_id", fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-copy group, the one with the smallest id.

    Columns stay as they are. Repeated rows of a document count as copies, so
    one of them stays; a group without any id keeps the document with the
    smallest text hash.
    """
    keyed, key = row_key(docs, "_near")
    prints = written(keyed.select("doc_id", *key, fingerprint(F.col("text"), shingle).alias("fp")),
                     "simhash-fingerprints")
    groups = prints.join(near_roots(prints.select("fp").distinct(), max_bits), "fp")
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *key)).alias("first"))
    keep = first.select(*[F.col(f"first.{k}").alias(k) for k in key])
    return (keyed.join(keep, key, "left_semi").dropDuplicates(key).select(*docs.columns))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return simhash_groups(documents(spark, data_dir))
