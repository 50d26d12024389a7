"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from wxframe.llm import simhash as sh


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not tokens:
        return 0
    shingles = ([" ".join(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
                if len(tokens) >= 3 else [" ".join(tokens)])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], max_bits: int = 2) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(80)]
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \t\n"), (903, "One"),
                                          (904, "one"), (905, "two words"), (906, "x " * 30000)]
    for i in range(40):
        base = rng.choices(vocabulary, k=rng.choice([5, 400, 1200]))
        rows.append((i * 10, " ".join(base)))
        for k in range(rng.randint(0, 4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((i * 10 + k + 1, " \n".join(copy).upper() if k % 2 else " ".join(copy)))
    return rows


def test_groups_match_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(d, t, 1, "z") for d, t in rows],
                                 "doc_id long, text string, fp int, root string").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in sh.simhash_groups(docs).collect()}
    prints = {d: slow_fingerprint(t) for d, t in rows}
    groups = slow_groups(prints)
    assert got == {d: (f"{prints[d]:016x}", groups[d]) for d in prints}
    assert len(set(groups.values())) < len(rows) - 10  # the copies do form groups


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    rows += rows[:20] + [(None, "an unnamed text of some length"), (None, None)]
    docs = spark.createDataFrame([(d, t, "s") for d, t in rows], "doc_id long, text string, fp string")
    kept = sh.drop_near_copies(docs)
    assert kept.columns == docs.columns
    groups = slow_groups({d: slow_fingerprint(t) for d, t in corpus()})
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(groups.values()))
    assert ids.count(None) == 1  # the empty unnamed text is a copy of document 900


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sh.simhash_groups(none).count() == 0
    assert sh.drop_near_copies(none).count() == 0


def test_links_survive_splitting_dense_and_scattered_points():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    points = set(seeds.tolist())
    for seed in seeds[:200].tolist():
        for _ in range(6):
            points.add(seed ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    points |= {int(seeds[0]) ^ mask for mask in range(1200)}  # one dense ball
    at = np.array(sorted(points), np.uint64)
    near = np.bitwise_count(at[:, None] ^ at) <= 2
    want = np.arange(len(at))
    while True:
        low = np.where(near, want, len(at)).min(1)
        if (low == want).all():
            break
        want = low
    assert (sh.link_points(at) == want).all()
    # Every close pair meets in some shard of the tree over the whole space.
    tree = sh.build_tree(at[::3], len(at) * 50)
    shards = [set(rows.tolist()) for _, rows in sh.shards_of(at, tree)]
    assert len(shards) > 4
    for a, b in zip(*np.nonzero(np.triu(near, 1))):
        assert any(a in s and b in s for s in shards)
