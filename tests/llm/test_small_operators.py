"""Piecewise fingerprints, URL verdicts and shards against plain Python."""

from __future__ import annotations

import hashlib
import random
import time
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wxframe.llm import piecewise as pw
from wxframe.llm import sharding, urlfilter


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghéü", k=rng.randint(2, 9))) for _ in range(words))


# --- piecewise fingerprints


@pytest.mark.parametrize("words", [40, 300, 5000])
def test_edits_keep_most_of_a_fingerprint(words):
    text = prose(1, words)
    own = pw.fingerprint_of(text)
    cut = len(text) // 2
    assert pw.likeness(own, pw.fingerprint_of(text[:cut] + "inserted words" + text[cut:])) > 0.8
    assert pw.likeness(own, pw.fingerprint_of(pw.edited(text, prose(2, words)))) > 0.45
    assert pw.likeness(own, pw.fingerprint_of(prose(3, words))) < 0.4


@given(st.text(alphabet="ABCD", max_size=30), st.text(alphabet="ABCD", max_size=30))
def test_common_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    assert pw._common(a, b) == table[-1][-1]


def test_neighbours_meet_across_ranges(spark):
    rows = [(i * 3, prose(i, 30 + i % 50)) for i in range(60)]
    rows += [(1000, None), (1001, ""), (1002, "ab"), (1003, "x" * 200_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_chars int")
    got = {r.doc_id: r for r in pw.edit_check(docs.repartition(7)).collect()}
    assert len(got) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[i - 1][1] or ""
        changed = pw.edited(text, following)
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert row.fingerprint == pw.fingerprint_of(text)
        assert row.edited_fingerprint == pw.fingerprint_of(changed)
        assert row.near_edited == pw.likeness(row.fingerprint, row.edited_fingerprint)
        assert row.near_next == pw.likeness(row.fingerprint, pw.fingerprint_of(following))


def test_edit_check_of_few_rows(spark):
    docs = spark.createDataFrame([(None, "one text")], "doc_id long, text string")
    assert pw.edit_check(docs).collect()[0].near_next == 1.0
    assert pw.edit_check(docs.limit(0)).count() == 0


# --- URL verdicts

URLS = [
    ("https://a.example.net/en/1?x=1", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://EXAMPLE.net/en", "example.net", "/en", "net/", "block"),
    ("http://other.net/", "other.net", "/", "net/", "block"),
    ("http://other.net", "other.net", "", None, "allow"),
    ("http://example.com/de/a#b", "example.com", "/de/a", "example.com/de/", "block"),
    ("http://example.com/den/a", "example.com", "/den/a", None, "allow"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("http://x.org/fr/y", "x.org", "/fr/y", "org/fr/", "allow"),
    ("mailto:x", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("a://b?c://d/e", "b", "", None, "allow"),
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u[0], "mine") for i, u in enumerate(URLS)],
                                  "page_id int, url string, host string")
    got = urlfilter.judge_urls(pages).orderBy("page_id")
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert [tuple(r)[1:] for r in got.collect()] == URLS
    assert urlfilter.judge_urls(pages.limit(0)).count() == 0


hosts = st.lists(st.sampled_from(["a", "b", "com"]), min_size=1, max_size=3).map(".".join)
paths = st.text(alphabet="/xy", max_size=5).map(lambda p: "/" + p)


@given(st.lists(st.tuples(st.sampled_from(["allow", "block"]), hosts, paths), max_size=8), hosts, paths)
def test_longest_rule_wins(rules, host, path):
    rules = [urlfilter.Rule(*r) for r in rules]
    fit = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fit, key=lambda r: (len(r.host), len(r.path), r.verdict), default=None)
    assert urlfilter.UrlTrie(rules).find(host, path) == best


def test_long_addresses_and_rule_bound(monkeypatch):
    rules = [urlfilter.Rule("block", "a.com", f"/{'x' * n}") for n in (1, 5, 3)]
    trie = urlfilter.UrlTrie(rules)
    started = time.perf_counter()
    assert trie.find("a.com", "/" + "x" * 1_000_000) == rules[1]
    assert trie.find("a.com", "/y" * 500_000) is None
    assert time.perf_counter() - started < 1
    monkeypatch.setattr(urlfilter, "MAX_BYTES", 100_000)
    with pytest.raises(ValueError, match="bytes"):
        urlfilter.UrlTrie(urlfilter.Rule("block", f"h{i}.com", "/") for i in range(1000))


# --- shards


def test_shards_move_only_to_the_new_one(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 20)
    rows = [(i, f"text {i}é") for i in range(3000)] + [(5, "text 5é")] * 200 + [(None, None), (None, "")]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, shard int")
    got = sharding.shard_documents(docs, 8).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
        text = "" if r.doc_id is None else f"text {r.doc_id}é"
        assert (r.size, r.text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 9).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in got)
    counts = Counter(r.shard for r in {r.doc_id: r for r in got}.values())
    assert set(counts) == set(range(8)) and max(counts.values()) < 1.25 * 3000 / 8
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_weights_scale_shares(spark):
    ids = spark.range(20000)
    got = {r.shard: r["count"] for r in
           ids.select(sharding.rendezvous_shard(ids.id, [1, 3, 0, 4]).alias("shard"))
           .groupBy("shard").count().collect()}
    assert set(got) == {0, 1, 3}
    assert abs(got[1] / got[0] - 3) < 0.4 and abs(got[3] / got[0] - 4) < 0.5
