"""Mix documents so that token totals per source match target weights.

Membership is soft. A classifier learnt from a bounded labelled sample gives each
document a probability per source from its words; the source a document states is
further evidence, right with probability ``TRUST`` for large and small sources alike.
A document without a source is thus spread over the sources it reads like.

Each document then gets a rate, the expected number of times it is used. Rates
start at 1 and are fitted by least squares under two bounds, not negative and at
most ``max_rate``, so that expected tokens per source meet the targets. Projected
gradient steps do this: a step moves every rate against the mismatch of its
sources and projects it back between the bounds. As each step is linear before
the projection, the steps so far add up to one number per source, so a pass reads
one narrow table and sends one sum per source to the driver.

Words tell only the largest sources apart; all smaller ones are read as one. Each
still has a target of its own, kept in a table: its documents start at the rate
that meets it, and the fit moves them together.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.common import documents, hashed_sample, row_key, words, written

# Labelled documents learnt from at most, and word buckets they are described by.
MAX_LABELLED = 5_000
FEATURES = 128
# Sources told apart by words at most. The others are read as one, but each has its
# own target.
MAX_SOURCES = 64
OTHER = "(other sources)"
TRUST = 0.95
# Targets are token shares to this power: below 1, small sources gain.
TEMPERATURE = 0.7
# A source is done within this share of its own target; one without a target, within the
# second share of all tokens.
PASSES, TOLERANCE, LEFTOVER = 40, 0.01, 1e-3
# Sources that documents belong to only by small shares take short steps.
LEAST_OWN = 0.2
# With rates of at most 1 every source keeps this much room below its own tokens.
ROOM = 0.95
# Sources that hold at most this share of all tokens together may miss their target,
# so that they don't limit the others.
NEGLIGIBLE = 0.01
# Default weights leave at least this share of all tokens, whatever the sources' sizes.
LEAST_KEPT = 0.5


def _features(text: Column) -> Column:
    return words(F.lower(text))


def _stated(sources: list[str]) -> Column:
    """Number of the stated source, the last one for any other, NULL for none."""
    place = F.array_position(F.lit(sources), F.col("source"))
    return F.when(F.col("source").isNotNull(),
                  F.when(place > 0, place - 1).otherwise(len(sources) - 1)).cast("double")


def membership(docs: DataFrame, sources: list[str], limit: int = MAX_LABELLED) -> DataFrame:
    """Add tokens (number of words) and share, an array of a probability per source."""
    hashed = HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES)
    ready = hashed.transform(docs.withColumns({
        "_words": _features(F.col("text")), "_stated": _stated(sources)}))
    labelled = ready.where("_stated is not null").select("_stated", "_features", "doc_id")
    sample = written(hashed_sample(labelled, limit, "_stated"), "mixing-sample")
    count = len(sources)
    even = F.array(*[F.lit(1.0 / count)] * count)
    seen = {int(r["_stated"]): r["count"] for r in sample.groupBy("_stated").count().collect()}
    if len(seen) > 1:
        model = LogisticRegression(featuresCol="_features", labelCol="_stated", maxIter=20,
                                   regParam=0.1, family="multinomial", probabilityCol="_read",
                                   rawPredictionCol="", predictionCol="").fit(sample)
        ready = model.transform(ready).withColumn("_read", vector_to_array("_read"))
    else:
        ready, seen = ready.withColumn("_read", even), dict.fromkeys(range(count), 1)
    # Sources the sample lacks keep a small probability.
    read = [F.coalesce(F.get("_read", F.lit(i)), F.lit(0.0)) + 1e-6 for i in range(count)]
    # The classifier's probabilities hold each source's share of the sample, which the
    # stated source replaces.
    usual = [seen.get(i, 0) / sum(seen.values()) + 1e-6 for i in range(count)]
    astray = F.get(F.lit([(1 - TRUST) / max(1 - u, 1e-6) for u in usual]), F.col("_stated").cast("int"))
    stated = [F.when(F.col("_stated").isNull(), 1.0).when(F.col("_stated") == i, TRUST / u)
              .otherwise(astray) for i, u in enumerate(usual)]
    ready = (ready.withColumn("tokens", F.size("_words").cast("long"))
             .withColumn("_joint", F.array(*[r * s for r, s in zip(read, stated)])))
    total = F.aggregate("_joint", F.lit(0.0), lambda a, b: a + b)
    return (ready.withColumn("_total", total)
            .withColumn("share", F.transform("_joint", lambda x: x / F.col("_total")))
            .select(*docs.columns, "tokens", "share"))


def _rate(steps: list[float], max_rate: float) -> Column:
    """Rates after steps that add up to ``steps`` per source, between the bounds."""
    moved = F.col("start")
    for i, step in enumerate(steps):
        moved = moved - F.get("share", F.lit(i)) * step
    return F.least(F.greatest(moved, F.lit(0.0)), F.lit(float(max_rate)))


def _filled(sizes: list[tuple[float, float]], total: float) -> float:
    """Tokens per weight at which sources use ``total`` tokens, each at most what it has.

    ``sizes`` has (tokens, weight) of each source, by ascending tokens per weight.
    """
    weight = sum(w for _, w in sizes)
    for have, own in sizes:
        if have * weight >= total * own:
            return total / weight
        total, weight = total - have, weight - own
    return math.inf


def token_level(sizes: list[tuple[float, float]], max_rate: float, least_kept: float) -> float:
    """Target tokens per weight; a source that has fewer gives all it has.

    ``sizes`` has (tokens, weight) of each source with both above zero; the tokens
    are those at the highest rate. Above a rate of 1 the targets add up to the
    present tokens. Else they are the largest that all but negligible sources
    can meet, or larger if those would leave less than ``least_kept`` of the tokens.
    """
    sizes = sorted(sizes, key=lambda x: x[0] / x[1])
    total = sum(have for have, _ in sizes)
    if max_rate > 1:
        return _filled(sizes, total / max_rate)
    passed, level = 0.0, 0.0
    for have, weight in sizes:
        passed += have
        if passed > NEGLIGIBLE * total:
            level = ROOM * have / weight
            break
    return max(level, _filled(sizes, least_kept * total))


def _targets(members: DataFrame, weights: list[float], smaller: DataFrame | None,
             max_rate: float, least_kept: float) -> tuple[list[float], DataFrame]:
    """Target tokens of each place in share, and ``members`` with the rates to start from.

    Rates start at 1. ``smaller`` has source and weight of the sources that share the
    last place: their documents start at the rate that meets their own source's
    target, and the last place's target is the sum of theirs.
    """
    present = list(members.agg(*[F.coalesce(F.sum(F.col("tokens") * F.get("share", F.lit(i))),
                                            F.lit(0.0)) for i in range(len(weights))]).first())
    most = [max_rate * p for p in present]
    sizes = [(m, w) for m, w in zip(most, weights) if m > 0 and w > 0]
    if smaller is None:
        level = token_level(sizes, max_rate, least_kept)
        return ([min(m, level * w) if w > 0 else 0.0 for m, w in zip(most, weights)],
                members.withColumn("start", F.lit(1.0)))
    have, weight = F.col("have"), F.col("weight")
    table = written(members.groupBy("source").agg((max_rate * F.sum("tokens")).alias("have"))
                    .join(smaller, "source"), "mixing-sources")
    # Sources with about the same tokens per weight count together.
    alike = (table.where((have > 0) & (weight > 0)).groupBy(F.floor(64 * F.log2(have / weight)))
             .agg(F.sum(have), F.sum(weight)).collect())
    level = token_level(sizes + [(r[1], r[2]) for r in alike], max_rate, least_kept)
    goal = F.when(weight > 0, F.least(have, level * weight)).otherwise(0.0)
    table = table.select("source", goal.alias("goal"), F.when(have > 0, max_rate * goal / have)
                         .otherwise(1.0).alias("start"))
    targets = [min(m, level * w) if w > 0 else 0.0 for m, w in zip(most, weights)]
    targets[-1] = table.agg(F.sum("goal")).first()[0] or 0.0
    started = members.join(table.drop("goal"), "source", "left").withColumn(
        "start", F.coalesce("start", F.lit(1.0)))
    return targets, written(started, "mixing-started")


def fit_rates(members: DataFrame, targets: list[float], max_rate: float,
              passes: int = PASSES) -> tuple[list[float], list[float]]:
    """Steps per place in share that make token totals match, and the totals reached.

    ``members`` has tokens, share and start. Steps end once every source meets its own
    target, however small, or comes no nearer to it because its documents' rates are at
    their bounds.
    """
    count = len(targets)
    share = [F.get("share", F.lit(i)) for i in range(count)]
    tokens = F.col("tokens")
    have = members.agg(
        *[F.coalesce(F.sum(tokens * F.col("start") * s), F.lit(0.0)) for s in share],
        *[F.coalesce(F.sum(tokens * s * s), F.lit(0.0)) for s in share]).first()
    present, own = list(have)[:count], list(have)[count:]
    steps, reached, before = [0.0] * count, present, [math.inf] * count
    scale = [max(o, LEAST_OWN * p) for o, p in zip(own, present)]
    close = [TOLERANCE * t or LEFTOVER * sum(present) for t in targets]
    for _ in range(passes if sum(present) else 0):
        miss = [r - t for r, t in zip(reached, targets)]
        if all(abs(m) <= c or abs(m) > 0.98 * b for m, c, b in zip(miss, close, before)):
            break
        before = list(map(abs, miss))
        steps = [s + m / c if c else s for s, m, c in zip(steps, miss, scale)]
        rate = _rate(steps, max_rate)
        reached = list(members.agg(*[F.sum(tokens * rate * s) for s in share]).first())
    return steps, reached


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                max_rate: float = 1.0) -> DataFrame:
    """Per document: key columns, doc_id, source, tokens, rate and copies.

    ``weights`` gives target weights by source; sources it lacks have a weight of
    zero. By default every source is
    weighted by its tokens to the power ``TEMPERATURE``. A source too small for its
    target is used as far as it goes and the others keep theirs. ``copies`` is the rate
    rounded up or down by a hash of the document, so that totals hold on average
    and a repeated run makes the same choice.

    Every row stays, repeated rows with equal results. Documents without words
    have no tokens; they get the rate of their sources like any other. Rows
    with a NULL source are spread over the sources by their words.
    """
    slim = docs.select("doc_id", "source", "text")
    least_kept = LEAST_KEPT if weights is None else 0.0
    if weights is None:
        size = F.coalesce(F.sum(F.length("text")), F.lit(0))
        every = (slim.where("source is not null").groupBy("source")
                 .agg(F.pow(size, F.lit(TEMPERATURE)).alias("weight")))
        largest = every.orderBy(F.desc("weight"), "source").limit(MAX_SOURCES).collect()
        weights = {r.source: r.weight for r in largest}
    else:
        given = docs.sparkSession.createDataFrame(
            [(s, float(w)) for s, w in weights.items()], "source string, weight double")
        every = (slim.where("source is not null").select("source").distinct()
                 .join(given, "source", "left").fillna(0.0, "weight"))
    smaller = None
    if len(weights) >= MAX_SOURCES:
        named = sorted(weights, key=lambda s: (-weights[s], s))[:MAX_SOURCES - 1]
        smaller = every.where(~F.col("source").isin(named))
        weights = {s: weights[s] for s in named}
    # Without any source all documents count as one.
    sources = [*sorted(weights), OTHER]
    shares = [*(float(weights[s]) for s in sources[:-1]), 0.0 if weights else 1.0]
    keyed, key = row_key(slim, "_mix")
    members = written(membership(keyed, sources).drop("text"), "mixing-members")
    targets, members = _targets(members, shares, smaller, max_rate, least_kept)
    steps, _ = fit_rates(members, targets, max_rate)
    uniform = (F.pmod(F.xxhash64(*key), F.lit(1 << 30)) + 0.5) / (1 << 30)
    return (members.withColumn("rate", _rate(steps, max_rate))
            .select(*key, "doc_id", "source", "tokens", "rate",
                    F.floor(F.col("rate") + uniform).cast("int").alias("copies")))


def thin_sources(docs: DataFrame) -> DataFrame:
    """Documents chosen so that sources match their default targets.

    Columns stay unchanged and no document is repeated: rates are at most 1.
    """
    keyed, key = row_key(docs, "_mix")
    chosen = mix_sources(docs).where("copies > 0").select(*key).distinct()
    return keyed.join(chosen, key, "left_semi").select(*docs.columns)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and copies of every document."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "source", "tokens", "rate",
                                                          "copies")
