import hashlib
import random
from collections import defaultdict

import numpy as np

from wxframe.llm import prefixtrie


def turn(name, words):
    return {"turn": None, "key": hashlib.md5(name.encode()).hexdigest(), "words": words}


def expected(conversations):
    """Every node by its members, straight from the definition."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * n[-1][1] for n in below if n)
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                     len(children), len(leaves), saved,
                     hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=str)


def random_conversations(rng, count, names):
    """Made-up turns, few of them different, so that many beginnings are shared."""
    def one():
        return tuple((name, len(name) * 3) for name in rng.choices(names, k=rng.randrange(5)))

    out = {i * 3: one() for i in range(count)}
    out |= {1000 + i: (("a", 3), ("b", 3)) for i in range(count // 2)}  # copies
    out[5000] = tuple((f"long{i}", 1) for i in range(60))
    out[5001] = out[5000][:40]
    return out


def trie(spark, conversations, parts):
    rows = [(i, [turn(*t) for t in turns], 7) for i, turns in conversations.items()]
    df = spark.createDataFrame(
        rows, "conv_id long, turns array<struct<turn:long,key:string,words:int>>, depth int")
    return prefixtrie.prefix_trie(df.repartition(parts))


def test_nodes_equal_the_definition(spark, monkeypatch):
    conversations = random_conversations(random.Random(3), 80, ["a", "b", "cc"])
    out = trie(spark, conversations, 3)
    assert sorted(map(tuple, out.collect()), key=str) == expected(conversations)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many shards
    try:
        out = trie(spark, conversations, 3)
        assert sorted(map(tuple, out.collect()), key=str) == expected(conversations)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_smallest_tables(spark):
    assert trie(spark, {}, 1).count() == 0
    only = {4: (), 9: ()}
    assert [tuple(r) for r in trie(spark, only, 2).collect()] == expected(only)


def test_find_close_equals_a_stack():
    rng = random.Random(4)
    for _ in range(200):
        steps, depth = [1], 1
        while depth:
            steps.append(rng.choice([1, -1]) if len(steps) < 60 else -1)
            depth += steps[-1]
        stack, want = [], {}
        for i, step in enumerate(steps):
            if step == 1:
                stack.append(i)
            else:
                want[stack.pop()] = i
        opens = np.array(sorted(want))
        got = prefixtrie.find_close(np.cumsum(steps), opens)
        assert got.tolist() == [want[i] for i in opens.tolist()]


def test_turns_are_ordered_and_odd_rows_defined(spark):
    rows = [(1, 2, "user", "two words"), (1, None, None, None), (1, 0, "user", " a\tb  c "),
            (1, 2, "user", "two words"), (None, 1, "user", "nobody's"), (2, 1, "us", "er")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.turns for r in prefixtrie.ordered_turns(turns.repartition(3)).collect()}
    assert set(got) == {1, 2}
    assert [(t.turn, t.words) for t in got[1]] == [(None, 0), (0, 3), (2, 2), (2, 2)]
    assert got[1][2].key == got[1][3].key and got[2][0].key != got[1][0].key
