"""Quality classifier from a sparse ensemble of rules.

Shallow trees over text statistics are taken apart into rules: every path from a
root is a conjunction such as ``symbols > 0.02 and repeats <= 0.1``. A logistic
model with a lasso penalty gives most rules the weight zero. The few that remain
are compiled into one Spark column expression, so scoring runs no Python and a
reader can see why a document scored as it did.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.common import documents, held_out, labelled_sample, let, words, written
from wxframe.llm.quality import text_metrics

# Labelled documents learnt from at most.
MAX_LABELLED = 10_000
TREES, DEPTH = 20, 3
LASSO = 1e-3
THRESHOLD = 0.5

# Shares are of words or characters, so that text length matters only where named.
STATISTICS = ["words", "word_length", "symbols", "repeats", "repeated_lines", "different_words",
              "capitals", "digits", "exclamations", "line_words"]
Condition = tuple[int, bool, float]  # statistic, whether above, threshold


def statistics(text: Column) -> Column:
    """Array of the ``STATISTICS`` of a text; zeros for NULL and blank texts."""
    full = F.coalesce(text, F.lit(""))

    def count(keep: str) -> Column:
        return F.length(F.regexp_replace(full, f"[^{keep}]+", "")).cast("double")

    def build(m: Column) -> Column:
        n, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
        lines = F.size(F.split(full, "\n"))
        different = F.size(F.array_distinct(F.transform(words(F.lower(full)), lambda w: F.xxhash64(w))))
        return F.array(*[c.cast("double") for c in (
            m["n_words"], m["word_chars"] / n, m["n_symbols"] / chars, m["n_repeat_words"] / n,
            m["n_dup_lines"] / lines, different / n, count("\\p{Lu}") / chars,
            count("0-9") / chars, count("!") / chars, m["n_words"] / lines)])

    return let(text_metrics(text), build)


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Rules of all paths in a fitted forest's description.

    Each line ``If (feature 2 <= 0.5)`` or ``Else (feature 2 > 0.5)`` opens a
    branch whose depth is its indentation.
    """
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        indent = len(found[1])
        path = [p for p in path if p[0] < indent]
        path.append((indent, (int(found[2]), found[3] == ">", float(found[4]))))
        rules.add(tuple(sorted({c for _, c in path})))
    return rules


def _holds(rule: tuple[Condition, ...], stats: Column) -> Column:
    out = F.lit(True)
    for at, above, limit in rule:
        value = F.get(stats, F.lit(at))
        out = out & (value > limit if above else value <= limit)
    return out


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``describe`` lists them for a reader."""

    rules: tuple[tuple[Condition, ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability of good quality, 0 to 1."""

        def add(stats: Column) -> Column:
            logit = F.lit(self.intercept)
            for rule, weight in zip(self.rules, self.weights):
                logit = logit + F.when(_holds(rule, stats), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-logit))

        return let(statistics(text), add)

    def describe(self) -> list[str]:
        return [f"{weight:+.3f} if " + " and ".join(
            f"{STATISTICS[at]} {'>' if above else '<='} {limit:g}" for at, above, limit in rule)
            for rule, weight in zip(self.rules, self.weights)]


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality",
              limit: int = MAX_LABELLED) -> RuleModel:
    """Learn from at most ``limit`` labelled documents outside the held-out fold.

    Without labels of both kinds there are no rules, and every text scores the
    share of positive labels (0 without any label).
    """
    sample = written(labelled_sample(docs, labels, label, limit)
                     .select("label", statistics(F.col("text")).alias("stats")), "rule-statistics")
    good, every = sample.agg(F.sum("label"), F.count("*")).first()
    share = min(max((good or 0) / max(every, 1), 1e-9), 1 - 1e-9)
    plain = RuleModel((), (), math.log(share / (1 - share)))
    if not good or good == every:
        return plain
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, subsamplingRate=0.7).fit(
        sample.select("label", array_to_vector("stats").alias("features")))
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return plain
    fires = F.array(*[_holds(r, F.col("stats")).cast("double") for r in rules])
    fitted = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=100,
                                standardization=False).fit(
        written(sample.select("label", fires.alias("fires")), "rule-matches")
        .select("label", array_to_vector("fires").alias("features")))
    kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if abs(w) > 1e-6]
    return RuleModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(fitted.intercept))


def score_quality(docs: DataFrame, model: RuleModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add score and predicted (1 from ``threshold`` on) to every row.

    NULL and empty texts are scored by their statistics, all zero. Repeated
    rows stay; existing columns of these names are replaced.
    """
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = documents(spark, data_dir)
    model = fit_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
