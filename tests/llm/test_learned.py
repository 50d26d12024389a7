"""Toxicity, quality and mixing on small corpora that the tests build.

The texts are made up: random syllables with invented terms of abuse.
"""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wxframe.llm import mixing, ruleset, toxicity
from wxframe.llm.common import Memo, hashed_sample


def prose(rng: random.Random, count: int, letters: str = "aeioulmnrst") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_matches_edit_distance():
    stems = ("abcabc", "bcabca", "abca", "cccccc")
    matcher = toxicity.FuzzyStems(stems)
    rng = random.Random(3)
    for _ in range(4000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        begins = [word[:k] for k in range(len(word) + 1)]
        exact = any(word.startswith(s) for s in stems)
        near = any(edits(b, s) <= 1 for b in begins for s in stems if len(s) >= 6)
        assert matcher.match(word) == (2 if exact else 1 if near else 0), word


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(900):
        text, toxic, good = prose(rng, rng.randint(30, 80)), i % 6 == 0, i % 5 != 0
        if toxic:
            for _ in range(2):
                text[rng.randrange(len(text))] = rng.choice(["wubbler", "gruzzak", "fipps"])
        if not good:
            text = [w + "%%&" for w in text]
        rows.append((i, " ".join(text), f"s{i % 3}", 1.0))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    return docs.repartition(4), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels)
    assert {"wubbler", "gruzzak", "fipps"} == set(model.stems)
    clean = " ".join(prose(random.Random(5), 40))
    odd = spark.createDataFrame([
        (1, None), (2, ""), (3, clean), (4, clean + " you wubbler"), (5, clean + " WUBBLERS!"),
        (6, clean + " you wubler, you gruzzzak"), (7, clean + ' he said "you wubbler" once'),
        (7, clean + ' he said "you wubbler" once'), (8, (clean + " ") * 3000 + "wubbler")],
        "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(odd, model).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 1, 7: 0, 8: 1}
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == [*docs.columns, "predicted"]
    assert scored.join(labels, "doc_id").where("predicted != toxic").count() == 0
    assert toxicity.drop_toxic(docs, labels).count() == 750


def test_long_quotations_and_merged_stems():
    kinds = Memo(toxicity.FuzzyStems(("wubbler",)).match)
    filler = "word " * 400
    for quoted in ('"{}"', "“{}”", "«{}»", "„{}“"):
        counts = toxicity.count_hits("they said " + quoted.format(f"{filler}wubbler {filler}"), kinds)
        assert counts[0] == 0 and counts[3] > 0, quoted
    # Unclosed marks quote nothing and cost no more than reading them.
    assert toxicity.count_hits("“ " * 200_000 + "wubbler", kinds)[0] == 1
    # Every beginning of many words merges into one stem a word.
    words = ["".join(w) for w in itertools.product("abcdefgh", repeat=4)]
    hits = {(w + "ending")[:n]: 9.0 for w in words for n in range(4, 11)}
    assert set(toxicity.choose_stems(hits)) == {w + "ending" for w in words}


def test_quality_rules_model(spark, corpus):
    docs, labels = corpus
    model = ruleset.fit_rules(docs, labels)
    assert 0 < len(model.rules) == len(model.describe())
    scored = ruleset.score_quality(docs, model).join(labels, "doc_id")
    assert scored.where("predicted != quality").count() < 10
    odd = spark.createDataFrame([(None,), ("",), ("w " * 50000,)], "text string")
    assert all(0 <= r.score <= 1 for r in ruleset.score_quality(odd, model).collect())


def test_nothing_to_learn_from(spark, corpus):
    docs, labels = corpus
    for some in (labels.limit(0), labels.where("toxic = 0 and quality = 0")):
        assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, some)).where(
            "predicted != 0").count() == 0
        assert ruleset.score_quality(docs, ruleset.fit_rules(docs, some)).where(
            "predicted != 0").count() == 0


def test_sample_is_the_smallest_hashes(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    by_hash = [r.doc_id for r in rows.orderBy(F.xxhash64("doc_id")).collect()]
    assert [r.doc_id for r in hashed_sample(rows, 500).collect()] == by_hash[:500]
    assert hashed_sample(rows, 15_000).count() == 15_000
    assert hashed_sample(rows.limit(0), 500).count() == 0


def test_mixture_meets_targets(spark):
    rng = random.Random(8)
    letters = {"a": "abcde", "b": "fghij", "c": "klmno"}
    rows = []
    for i in range(1500):
        source = rng.choice("aaaaaabbbc")
        rows.append((i, None if i % 20 == 0 else source,
                     " ".join(prose(rng, rng.randint(5, 60), letters[source])), source))
    rows += [(2000, "a", None, "a"), (2001, None, None, "a"), (2001, None, None, "a"), (None, "b", "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, rate string")
    for max_rate, weights in ((1.0, {"a": 1, "b": 1, "c": 1}), (5.0, {"a": 1, "b": 1, "c": 2})):
        got = mixing.mix_sources(docs, weights, max_rate).collect()
        assert len(got) == len(rows)
        truth = {r[0]: r[3] for r in rows}
        expected, drawn = defaultdict(float), defaultdict(float)
        for r in got:
            assert 0 <= r.rate <= max_rate and abs(r.copies - r.rate) < 1
            expected[truth[r.doc_id]] += r.rate * r.tokens
            drawn[truth[r.doc_id]] += r.copies * r.tokens
        total = sum(weights.values())
        for source, weight in weights.items():
            assert abs(expected[source] / sum(expected.values()) - weight / total) < 0.03
            assert abs(drawn[source] / sum(drawn.values()) - weight / total) < 0.08
    thin = mixing.thin_sources(docs)
    assert thin.columns == docs.columns and 0 < thin.count() <= len(rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.thin_sources(docs.limit(0)).count() == 0


def test_tiny_source_leaves_the_others_whole(spark):
    rng = random.Random(9)
    rows = [(i, f"s{i % 3}", " ".join(prose(rng, 40))) for i in range(1200)]
    rows.append((5000, "tiny", " ".join(prose(rng, 40))))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    for weights in (None, {"s0": 1, "s1": 1, "s2": 1, "tiny": 1}):
        used = defaultdict(float)
        for r in mixing.mix_sources(docs, weights).collect():
            used[r.source] += r.rate * r.tokens / (400 * 40)
        assert all(used[s] > 0.9 for s in ("s0", "s1", "s2")), used
    assert mixing.thin_sources(docs).count() > 1000


def test_small_source_meets_its_own_target(spark):
    rng = random.Random(12)
    letters = ["abcde", "fghij", "klmno", "pqrst"]
    rows = [(i, f"s{i % 3}", " ".join(prose(rng, 40, letters[i % 3]))) for i in range(6000)]
    rows += [(9000 + i, "small", " ".join(prose(rng, 40, letters[3]))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    # 0.2 % of the documents, to be used four times each.
    used = defaultdict(float)
    for r in mixing.mix_sources(docs, {"s0": 1, "s1": 1, "s2": 1, "small": 0.024}, 6.0).collect():
        used[r.source] += r.rate * r.tokens
    assert abs(used["small"] / used["s0"] - 0.024) < 0.0024, used


def test_token_level():
    large = [(100.0, 10.0)] * 4
    assert mixing.token_level(large, 1, 0) == pytest.approx(mixing.ROOM * 10)
    assert mixing.token_level([*large, (1.0, 1.0)], 1, 0) == pytest.approx(mixing.ROOM * 10)
    # Many small sources: half of all tokens stay, small sources are used whole.
    small = [(1.0, 1.0)] * 100
    level = mixing.token_level([*large, *small], 1, 0.5)
    assert sum(min(have, level * w) for have, w in [*large, *small]) == pytest.approx(250)
    # Rates up to 3: the small source gives three times its tokens, the others the rest.
    level = mixing.token_level([(300.0, 1.0), (300.0, 1.0), (3.0, 1.0)], 3, 0)
    assert 2 * level + 3 == pytest.approx(201)


def test_every_source_has_its_own_target(spark):
    rng = random.Random(10)
    rows = [(i, f"s{i % 100}", " ".join(prose(rng, 20))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    weights = {f"s{i}": 1 + i % 2 for i in range(100)}
    for given in (None, weights):
        used = defaultdict(float)
        for r in mixing.mix_sources(docs, given).collect():
            used[r.source] += r.rate * r.tokens / 400
        for source, rate in used.items():
            assert abs(rate - (0.95 if given is None else 0.475 * weights[source])) < 0.1, source
