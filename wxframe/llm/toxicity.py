"""Toxicity scores from a learnt lexicon that tolerates misspelling.

1. Labelled documents give a lexicon of stems: beginnings of words that occur in
   many toxic documents and hardly in others.
2. The stems form a trie. Levenshtein automata for all of them are intersected
   with the trie and made deterministic as words come by, so one walk over a
   word's first letters tells whether it begins with a stem, exactly or with one
   letter missing, added or changed.
3. The words around each hit decide whether it is abuse or quotation: hits within
   quotation marks count apart, and hits close together count as one attack.
4. A logistic model over these counts gives the score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.common import Memo, documents, held_out, labelled_sample, written

# Labelled documents learnt from at most.
MAX_LABELLED = 10_000
STEM_LETTERS = (4, 12)
# Stems from this length on may hold one error.
FUZZY_LETTERS = 6
# A stem must be this much more frequent among toxic documents, with a
# log-likelihood ratio that chance does not reach among millions of stems.
MIN_RATIO, MIN_EVIDENCE = 10, 25
CONTEXT_WORDS = 20
THRESHOLD = 0.7

WORD = re.compile(r"\w+")
# A quotation of any length within one line.
QUOTES = re.compile("\"[^\"\n]+\"|“[^“”\n]+”|«[^«»\n]+»|„[^„“”\n]+[“”]")
COUNTS = ["attacked", "exact", "misspelt", "quoted", "densest"]
EXACT, MISSPELT = 2, 1


class FuzzyStems:
    """Deterministic automaton for words that begin with a stem, or nearly."""

    def __init__(self, stems: tuple[str, ...]):
        # Trie nodes: children by letter, and the errors a stem ending here may hold.
        self.children: list[dict[str, int]] = [{}]
        self.allowed: list[int] = [-1]
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                node = self.children[node][letter]
            self.allowed[node] = int(len(stem) >= FUZZY_LETTERS)
        self.letters = {c for node in self.children for c in node}
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.found: list[int] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of the state for (trie node, errors so far) places."""
        places |= {(child, 1) for node, errors in places if not errors  # a letter left out
                   for child in self.children[node].values()}
        state = frozenset(p for p in places if not (p[1] and (p[0], 0) in places))
        if state not in self.numbers:
            self.numbers[state] = len(self.sets)
            self.sets.append(state)
            self.steps.append({})
            self.found.append(max([0, *(EXACT - errors for node, errors in state
                                        if errors <= self.allowed[node])]))
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        following = set()
        for node, errors in self.sets[state]:
            if letter in self.children[node]:
                following.add((self.children[node][letter], errors))
            if not errors:
                following.add((node, 1))  # a letter too many
                following |= {(child, 1) for child in self.children[node].values()}
        return self._state(following)

    def match(self, word: str) -> int:
        """EXACT, MISSPELT or 0 for a lower-case word."""
        state, best = self.start, 0
        for letter in word:
            letter = letter if letter in self.letters else ""
            steps = self.steps[state]
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            best = max(best, self.found[state])
            if best == EXACT or not self.sets[state]:
                break
        return best


@lru_cache(maxsize=2)
def _matcher(stems: tuple[str, ...]) -> Memo:
    """One automaton with its memo per Python worker."""
    return Memo(FuzzyStems(stems).match)


def count_hits(text: str | None, kinds: Memo) -> tuple[float, ...]:
    """The ``COUNTS`` of one text, damped by logarithms."""
    lowered = (text or "").lower()
    if not any(map(kinds.__getitem__, WORD.findall(lowered))):
        return (0.0,) * len(COUNTS)
    quotes = [m.span() for m in QUOTES.finditer(lowered)]
    exact = misspelt = quoted = densest = at_quote = 0
    recent: list[int] = []
    for place, word in enumerate(WORD.finditer(lowered)):
        kind = kinds[word.group()]
        if not kind:
            continue
        while at_quote < len(quotes) and quotes[at_quote][1] <= word.start():
            at_quote += 1
        if at_quote < len(quotes) and quotes[at_quote][0] < word.start():
            quoted += 1
            continue
        exact += kind == EXACT
        misspelt += kind == MISSPELT
        recent = [p for p in recent if place - p <= CONTEXT_WORDS] + [place]
        densest = max(densest, len(recent))
    return (float(exact + misspelt > 0), *map(math.log1p, (exact, misspelt, quoted, densest)))


@dataclass(frozen=True)
class ToxicityModel:
    """Stems with the weights of the hit counts."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability of abuse, 0 to 1."""
        counts = hit_counts(text, self.stems)
        logit = F.aggregate(F.zip_with(counts, F.lit(list(self.weights)), lambda c, w: c * w),
                            F.lit(self.intercept), lambda total, part: total + part)
        return 1 / (1 + F.exp(-logit))


def hit_counts(text: Column, stems: tuple[str, ...]) -> Column:
    """Array of the ``COUNTS`` for a text column."""

    @F.arrow_udf("array<double>")
    def counted(texts: pa.Array) -> pa.Array:
        kinds = _matcher(stems)
        return pa.array([count_hits(t, kinds) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return counted(text)


def learn_stems(sample: DataFrame) -> tuple[str, ...]:
    """Stems typical of toxic texts, from columns text and label.

    Stems are counted once per document, and copies of a document once, so that
    a much-copied toxic text does not make its every word a term of abuse. The bounded
    sample bounds the stems, as each needs the evidence of several toxic documents.
    """
    shortest, longest = STEM_LETTERS
    tokens = F.split(F.lower("text"), "[^\\p{L}\\p{N}_]+")
    shingles = F.transform(F.sequence(F.lit(1), F.greatest(F.size("tokens") - 2, F.lit(1))),
                           lambda i: F.xxhash64(F.slice("tokens", i, 3)))
    stems = F.flatten(F.transform(
        F.filter(F.array_distinct("tokens"), lambda w: F.length(w) >= shortest),
        lambda w: F.transform(F.sequence(F.lit(shortest), F.least(F.length(w), F.lit(longest))),
                              lambda n: F.substring(w, F.lit(1), n))))
    single = (sample.select("label", tokens.alias("tokens"))
              .withColumn("copy", F.array_min(shingles)).dropDuplicates(["copy"])
              .select("label", F.array_distinct(stems).alias("stems")))
    single = written(single, "toxicity-stems")
    toxic, every = single.agg(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == every:
        return ()
    base = toxic / every
    hits, clean = F.col("hits"), F.col("clean")
    share = hits / (hits + clean)
    evidence = 2 * (hits * F.log(share / base)
                    + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0))
    found = (single.select("label", F.explode("stems").alias("stem")).groupBy("stem")
             .agg(F.sum("label").alias("hits"), F.sum(1 - F.col("label")).alias("clean"))
             .where((hits / toxic > MIN_RATIO * clean / (every - toxic)) & (evidence > MIN_EVIDENCE))
             .collect())
    return choose_stems({r.stem: r.hits for r in found})


def choose_stems(hits: dict[str, float]) -> tuple[str, ...]:
    """Of stems that begin one another, the longest that loses no hits."""
    longer: dict[str, float] = {}
    for stem, count in hits.items():
        longer[stem[:-1]] = max(count, longer.get(stem[:-1], 0))
    ends = {stem for stem, count in hits.items() if longer.get(stem, 0) < 0.9 * count}
    return tuple(sorted((s for s in ends if not any(s[:n] in ends for n in range(len(s)))),
                        key=lambda s: (len(s), s)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents outside the held-out fold.

    Without labels of both kinds the score is the share of toxic labels for
    every text (0 without any label).
    """
    sample = written(labelled_sample(docs, labels, "toxic", limit), "toxicity-sample")
    toxic, every = sample.agg(F.sum("label"), F.count("*")).first()
    stems = learn_stems(sample)
    if not stems:
        share = min(max((toxic or 0) / max(every, 1), 1e-9), 1 - 1e-9)
        return ToxicityModel((), (0.0,) * len(COUNTS), math.log(share / (1 - share)))
    train = sample.select("label", array_to_vector(hit_counts(F.col("text"), stems)).alias("features"))
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(written(train, "toxicity-counts"))
    return ToxicityModel(stems, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add score and predicted (1 from ``threshold`` on) to every row.

    NULL and empty texts score like texts without a hit. Repeated rows stay;
    existing columns of these names are replaced.
    """
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that are not predicted toxic; columns unchanged."""
    scores = fit_toxicity(docs, labels).score(F.col("text"))
    return docs.where(scores < THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = documents(spark, data_dir)
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
