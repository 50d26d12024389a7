"""Trie of conversation beginnings: what many conversations have in common.

Conversations that start with the same turns share nodes. For each node the trie
tells how many conversations pass through it, how many ways lead on, and how many
words need not be processed again when the shared beginning is kept (as a prefix
cache or packed training batches do).

Conversations are sorted by their turns and cut into shards, wherever that falls. A
shard is one trie in balanced parentheses: a node opens, its subtree follows, and it
closes. The excess (opened minus closed) is kept with its minimum over blocks of
doubling size, so that ``find_close`` reaches a node's end in a logarithmic number
of steps. With both ends known, differences of running totals count a subtree's
conversations, leaves ("()" pairs) and saved words.

Only nodes on the first and last path of a shard can also lie in others. These
spines are merged afterwards; they are few, whatever the number of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wxframe.llm.common import words as word_list
from wxframe.llm.common import written

KEY_BYTES = 16
# A shard is closed once it has this many turns.
SHARD_TURNS = 1 << 20
# Sides of a shard on which a node may continue in another shard.
FIRST, LAST = 1, 2

# ``node`` and ``parent`` name a beginning by a hash of its turns. ``ends`` is the hash of
# the conversations that end at an inner node, and their list at a spine node.
NODES = {"node": pa.binary(), "parent": pa.binary(), "conv_id": pa.int64(),
         "parent_conv_id": pa.int64(), "depth": pa.int64(), "n_convs": pa.int64(),
         "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
         "words": pa.int64(), "ends": pa.string(), "sides": pa.int32(), "shard": pa.int64()}
NODE_SCHEMA = from_arrow_schema(pa.schema(NODES))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id and ``turns`` (array of turn, key, words) of every conversation, in order.

    Turns ascend, NULL first, ties by key: a 128-bit hash of role and text, where
    NULL counts as empty. Repeated rows are turns of their own. Rows without a
    conv_id belong to no conversation. Texts are hashed before the shuffle.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    one = F.struct("turn", key.alias("key"), F.size(word_list(text)).alias("words"))
    return (turns.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), one.alias("one"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns")))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each of ``opens``.

    That is the first later one with a smaller excess. All searches climb the
    blocks together until one holds such an excess, then descend into it.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        low = levels[-1]
        if len(low) % 2:
            low = np.append(low, low[-1])
        levels.append(np.minimum(low[::2], low[1::2]))
    wanted = excess[opens] - 1
    at, found_on = opens + 1, np.full(len(opens), -1)
    for k, level in enumerate(levels):
        # An even block is covered by the one above it, unless that is the last.
        look = np.flatnonzero((found_on < 0) & ((at % 2 == 1) | (k == len(levels) - 1)))
        hit = level[at[look]] <= wanted[look]
        found_on[look[hit]] = k
        at[look[~hit]] += 1
        up = found_on < 0
        at[up] //= 2
    for k in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(found_on == k)
        at[down] *= 2
        at[down] += levels[k - 1][at[down]] > wanted[down]
        found_on[down] = k - 1
    return at


def _shared(paths: list[bytes]) -> np.ndarray:
    """Number of turns that each path has in common with the one before."""
    shared = np.zeros(len(paths), np.int64)
    for i in range(1, len(paths)):
        old, new = paths[i - 1], paths[i]
        if old == new:
            shared[i] = len(new) // KEY_BYTES
            continue
        low, high = 0, min(len(old), len(new)) // KEY_BYTES
        while low < high:
            middle = (low + high + 1) // 2
            if old[:middle * KEY_BYTES] == new[:middle * KEY_BYTES]:
                low = middle
            else:
                high = middle - 1
        shared[i] = low
    return shared


def _names(path: bytes, first: int) -> list[bytes]:
    """Hashes of a path's beginnings with more than ``first`` turns, shortest first."""
    state, names = hashlib.md5(path[:first * KEY_BYTES]), []
    for at in range(first * KEY_BYTES, len(path), KEY_BYTES):
        state.update(path[at:at + KEY_BYTES])
        names.append(state.digest())
    return names


def _parents(level: np.ndarray) -> np.ndarray:
    """For nodes in opening order, the last node before that lies one level higher."""
    number = np.arange(len(level))
    order = np.argsort(level, kind="stable")
    place = level * len(level) + number
    parent = order[np.searchsorted(place[order], place - len(level)) - 1]
    parent[0] = 0
    return parent


def shard_nodes(ids: np.ndarray, paths: list[bytes], words: list[np.ndarray]) -> dict:
    """Nodes of the trie over one shard's sorted conversations, by column of ``NODES``.

    Children, leaves and saved words leave out spine nodes, whose own values are
    known only after merging.
    """
    depth = np.array([len(p) // KEY_BYTES for p in paths])
    shared = _shared(paths)
    opened = depth - shared
    # A path first closes what it doesn't share with the one before. The root
    # opens at the start and closes at the end.
    closed = np.append(depth[:-1] - shared[1:], depth[-1] + 1)
    runs = np.column_stack([opened, closed]).ravel()
    steps = np.concatenate([[1], np.repeat(np.tile([1, -1], len(paths)), runs)])
    excess = np.cumsum(steps)
    opens = np.flatnonzero(steps == 1)
    closes = find_close(excess, opens)
    level = excess[opens] - 1
    parent = _parents(level)

    # A node's members are the conversations that begin between its two ends.
    begins = 1 + np.cumsum(runs)[::2] - opened
    first = np.concatenate([[0], np.repeat(np.arange(len(paths)), opened)])
    after = np.searchsorted(begins, closes, side="right")
    n_convs = after - first
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.column_stack([first, after]).ravel())[::2]
    sides = FIRST * (first == 0) + LAST * (after == len(paths))
    inner = sides == 0

    new = [(path, own, n) for path, own, n in zip(paths, words, shared.tolist())
           if len(path) > n * KEY_BYTES]
    names = [hashlib.md5(b"").digest()] + [name for path, _, n in new for name in _names(path, n)]
    cost = np.concatenate([np.zeros(1, np.int64), *[own[n:] for _, own, n in new]])

    def below(values: np.ndarray) -> np.ndarray:
        """Sum over the inner nodes of each subtree."""
        total = np.concatenate([[0], np.cumsum(values * inner)])
        return total[np.searchsorted(opens, closes)] - total[:-1]

    ends: list[str | None] = [hashlib.sha256().hexdigest() if i else None for i in inner.tolist()]
    last_node = np.cumsum(opened)  # copies end where the path before them ended
    cuts = np.flatnonzero(np.diff(last_node, prepend=-1)).tolist()
    for start, stop in zip(cuts, [*cuts[1:], len(ids)]):
        listed, node = ",".join(map(str, ids[start:stop].tolist())), last_node[start]
        ends[node] = hashlib.sha256(listed.encode()).hexdigest() if inner[node] else listed
    known = inner[parent]
    return {"node": names, "parent": [names[p] for p in parent.tolist()], "conv_id": smallest,
            "parent_conv_id": pa.array(smallest[parent], mask=~known), "depth": level,
            "n_convs": n_convs,
            "n_children": np.bincount(parent[1:], inner[1:], len(opens)).astype(np.int64),
            "n_leaves": below(closes == opens + 1), "saved_tokens": below((n_convs - 1) * cost),
            "words": cost, "ends": ends, "sides": sides}


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut one sorted range into shards and give their nodes."""
    shard = TaskContext.get().partitionId() << 32
    ids: list[np.ndarray] = []
    paths: list[bytes] = []
    words: list[np.ndarray] = []

    def close() -> pa.RecordBatch:
        nodes = shard_nodes(np.concatenate(ids), paths, words)
        nodes["shard"] = np.full(len(nodes["node"]), shard)
        return pa.record_batch([pa.array(nodes[n], t) for n, t in NODES.items()], names=list(NODES))

    size = 0
    for batch in batches:
        ids.append(batch.column(0).to_numpy())
        paths += batch.column(1).to_pylist()
        counts = batch.column(2)
        flat, at = counts.flatten().to_numpy().astype(np.int64), counts.value_lengths().to_numpy()
        words += np.split(flat, np.cumsum(at)[:-1])
        size += len(flat)
        if size >= SHARD_TURNS:
            yield close()
            shard, size, ids, paths, words = shard + 1, 0, [], [], []
    if paths:
        yield close()


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of the joined lists of each node; lists arrive in order, one at a time."""
    def row(node: bytes, state) -> pa.RecordBatch:
        return pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    current = state = None
    for batch in batches:
        for node, listed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == current:
                state.update(b",")
            else:
                if state:
                    yield row(current, state)
                current, state = node, hashlib.sha256()
            state.update(listed.encode())
    if state:
        yield row(current, state)


def _merged_spines(nodes: DataFrame) -> DataFrame:
    """Spine nodes of all shards as whole nodes."""
    spine = nodes.where("sides > 0")
    # Each path along a shard's side is a chain. A node counts on the first of its chains.
    chains = spine.select("node", "shard", "depth", F.explode(F.expr(
        f"filter(array({FIRST}, {LAST}), side -> sides & side > 0)")).alias("side"))
    home = chains.groupBy("node").agg(F.min(F.struct("shard", "side")).alias("home"))
    merged = spine.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.first("words").alias("words"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    spine_children = (merged.where("depth > 0").groupBy(F.col("parent").alias("node"))
                      .agg(F.count("*").alias("more")))
    whole = written(merged.join(home, "node").join(spine_children, "node", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0))), "trie")
    # What a chain's own nodes add from each depth downwards; summed over the chains
    # through a node, that is its subtree.
    down = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    own = F.col("home") == F.struct("shard", "side")
    values = whole.select("node", "home", (F.col("n_children") == 0).cast("long").alias("leaf"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    subtree = (chains.join(values, "node")
               .select("node", *[F.sum(F.when(own, F.col(c)).otherwise(0)).over(down).alias(c)
                                 for c in ("leaf", "saved")])
               .groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")))
    ends = (spine.where(F.col("ends").isNotNull()).repartition("node")
            .sortWithinPartitions("node", "shard").select("node", "ends")
            .mapInArrow(_end_hashes, "node binary, ends_sha256 string"))
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return written(
        whole.join(subtree, "node").join(ends, "node", "left")
        .withColumn("parent", F.when(F.col("depth") > 0, F.col("parent")))
        .join(above, "parent", "left")
        .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
                (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "trie")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations`` has a unique conv_id and ``turns``, as ``ordered_turns`` gives them;
    NULL or empty turns make a member of the root alone. Returns, for each beginning:

    * conv_id: its smallest member (a conversation that starts with it);
    * depth: its turns; parent_conv_id: conv_id of the beginning one turn shorter;
    * n_convs: its members; n_children: the different next turns;
    * n_leaves: beginnings below it, or itself, that nothing continues;
    * saved_tokens: words saved below it, and by itself, if each beginning is
      processed once instead of once per member;
    * ends_sha256: hash of the members that end here, ascending and comma-joined.

    No conversations give no rows. A task holds one shard of turn hashes, or one
    conversation's if that is longer. The many conversations that may end at one node
    are hashed as a stream.
    """
    keys = F.transform("turns", lambda t: t["key"])
    paths = conversations.select(
        "conv_id", F.coalesce(F.unhex(F.array_join(keys, "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform("turns", lambda t: t["words"]), F.array().cast("array<int>"))
        .alias("words"))
    order = ["path", "conv_id"]
    nodes = written(paths.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_shards, NODE_SCHEMA), "trie")
    spines = _merged_spines(nodes)
    inner = nodes.where("sides = 0").withColumnRenamed("ends", "ends_sha256")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", "ends_sha256"]
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below_spine = (inner.where(F.col("parent_conv_id").isNull()).drop("parent_conv_id")
                   .join(above, "parent"))
    return (inner.where(F.col("parent_conv_id").isNotNull()).select(*columns)
            .union(below_spine.select(*columns)).union(spines.select(*columns)))
