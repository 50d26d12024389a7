"""Quality rules for documents, with line frequencies across documents.

Two kinds of rule decide whether a document is kept:

* *Text rules* look at one text: it needs ``MIN_WORDS`` words, and at most 30 %
  of its words may lie in eight-word windows that occur twice or more in it.
* *Line frequency* looks across documents of one host (here: ``source``). A line
  found in many different documents is boilerplate and is removed; a document of
  which little remains is rejected as depleted.

Copies of a document also share all their lines, yet their lines are no
boilerplate: the copies are for near-duplicate removal to thin out. The two are
told apart by company. Apart from lines found in more than ``MAX_TEXTS`` different
texts, a page has text of its own, while a near copy has at most changed lines that
still resemble frequent ones. Several hashes tell that lines resemble each other, so
that no single changed word hides it. Each text thus gets anchors: from its own lines
or, if it has none to speak of, from its longest line. A frequent line is boilerplate
unless one anchor comes along in half of its texts or more.

Everything runs as DataFrame expressions. Lines are counted by hash after
partial aggregation, so a line that a third of all documents share is one
partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.common import documents, let, words, written

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "[^#*$%&|<>]+"
# A line in more different texts of a host than this may be boilerplate.
MAX_TEXTS = 50
# Lines of fewer words count as short when they are compared; others have this many hashes.
SHORT_LINE, LIKENESSES = 8, 4
# Parts in which a frequent line is joined to its texts.
SPREAD = 16
# A document is depleted when boilerplate takes at least this share of its words.
DEPLETED_PERCENT = 80

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = [*METRICS, "base_failed", "removed_words", "kept"]


def repeat_words(tokens: Column, size: int = WINDOW_WORDS) -> Column:
    """Number of words that lie in a ``size``-word window found twice or more."""

    def covered(starts: Column) -> Column:
        # Ascending starts of repeated windows: each covers the words up to the
        # next start, at most ``size`` of them.
        gaps = F.transform(starts, lambda start, i: F.least(
            F.lit(size), F.coalesce(F.get(starts, i + 1) - start, F.lit(size))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        def starts(ranked: Column) -> Column:
            twice = F.filter(ranked, lambda w, i: F.coalesce(
                (F.get(ranked, i - 1)["h"] == w["h"]) | (F.get(ranked, i + 1)["h"] == w["h"]),
                F.get(ranked, i - 1)["h"] == w["h"], F.get(ranked, i + 1)["h"] == w["h"],
                F.lit(False)))
            return F.sort_array(F.transform(twice, lambda w: w["i"]))

        ranked = F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
                .otherwise(let(ranked, lambda r: let(starts(r), covered))))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (size - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, size)))

    return (F.when(F.size(tokens) < size, F.lit(0).cast("long"))
            .otherwise(let(F.transform(tokens, lambda w: F.xxhash64(w)),
                           lambda hashes: let(windows(hashes), repeated))))


def text_metrics(text: Column) -> Column:
    """Struct of the ``METRICS`` of a text; all zero for NULL and blank texts."""
    full = F.coalesce(text, F.lit(""))
    lines = F.transform(F.filter(F.split(full, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")),
                        lambda x: F.xxhash64(x))
    return let(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(full, SYMBOLS, "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        repeat_words(tokens).alias("n_repeat_words")))


def _likeness(tokens: Column) -> Column:
    """Hashes of a line of which lines with one other word share at least one.

    Of eight words or more, the smallest hashes of its three-word windows: a changed
    word changes three of them, so the smallest of the others stays among the first
    four. Of fewer words, a hash without each word in turn.
    """
    size = F.size(tokens)
    windows = F.transform(F.sequence(F.lit(1), size - 2),
                          lambda i: F.xxhash64(F.slice(tokens, i, 3), F.lit("window")))
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(
        F.slice(tokens, F.lit(1), i - 1), F.slice(tokens, i + 1, size), F.lit("without")))
    return F.when(size < SHORT_LINE, without).otherwise(
        F.slice(F.sort_array(windows), 1, LIKENESSES))


def _line_facts(text: Column) -> Column:
    """(words, hash, likeness) of each different line, compared by its lower-cased words."""
    lines = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n"), lambda x: let(
        words(x), lambda w: F.when(F.size(w) > 0, F.struct(
            F.size(w).alias("words"), F.xxhash64(w).alias("line"),
            _likeness(w).alias("like")))))
    return F.array_distinct(F.filter(lines, lambda x: x["words"] > 0))


def _text_key(df: DataFrame) -> DataFrame:
    """Host and text as never-NULL hashes; texts are told apart by 96 bits."""
    return df.withColumns({"_host": F.xxhash64("source"), "_text": F.xxhash64("text"),
                           "_text2": F.hash("text")})


KEY = ["_host", "_text", "_text2"]


def _anchors(facts: Column, often: Column, often_like: Column) -> Column:
    """Hashes, at least one of which near copies share and pages with own text do not.

    ``often`` has the hashes of lines found in many texts, ``often_like`` likenesses.
    """
    def size(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda total, x: total + x["words"])

    left = F.filter(facts, lambda x: ~F.array_contains(often, x["line"]))
    return let(left, lambda rest: let(
        F.filter(rest, lambda x: ~F.arrays_overlap(often_like, x["like"])),
        lambda own: F.when(2 * size(own) > size(rest), F.slice(F.sort_array(F.flatten(
            F.transform(own, lambda x: x["like"]))), 1, LIKENESSES))
        .otherwise(F.array_max(facts)["like"])))


def _frequent(texts: DataFrame, hashes: Column, max_texts: int, name: str) -> DataFrame:
    """Per text, those of its hashes that more than ``max_texts`` texts of its host have.

    A hash may come with a third of all texts. It is counted by partial sums and then
    joined in ``SPREAD`` parts.
    """
    each = texts.select(*KEY, F.explode(F.array_distinct(hashes)).alias("hash")).withColumn(
        "_part", F.pmod("_text", F.lit(SPREAD)).cast("int"))
    often = (each.groupBy("_host", "hash").agg(F.count("*").alias("texts"))
             .where(F.col("texts") > max_texts)
             .select("_host", "hash", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
                     .alias("_part")))
    return (each.join(often, ["_host", "hash", "_part"]).groupBy(*KEY)
            .agg(F.collect_set("hash").alias(name)))


def boilerplate_lines(texts: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """Boilerplate of each text that has any: the text key, line and words.

    ``texts`` has a row per different text: the text key and the facts of its lines.
    Only texts with a line above the limit are looked at further.
    """
    found = _frequent(texts, F.transform("facts", lambda x: x["line"]), max_texts, "often")
    sharing = written(texts.join(found, KEY), "quality-sharing")
    alike = _frequent(sharing, F.flatten(F.transform("facts", lambda x: x["like"])), max_texts, "alike")
    anchors = _anchors(F.col("facts"), F.col("often"),
                       F.coalesce("alike", F.array().cast("array<bigint>")))
    shared = F.filter("facts", lambda x: F.array_contains("often", x["line"]))
    lines = written(sharing.join(alike, KEY, "left").select(
        *KEY, F.array_distinct(anchors).alias("anchors"),
        F.inline(F.transform(shared, lambda x: F.struct(x["line"].alias("line"), x["words"].alias("words"))))),
        "quality-lines")
    company = (lines.select("_host", "line", F.explode("anchors").alias("anchor"))
               .groupBy("_host", "line", "anchor").agg(F.count("*").alias("together"))
               .groupBy("_host", "line").agg(F.max("together").alias("closest")))
    boilerplate = (lines.groupBy("_host", "line").agg(F.count("*").alias("texts"))
                   .join(company, ["_host", "line"]).where(2 * F.col("closest") < F.col("texts"))
                   .select("_host", "line", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part")))
    return (lines.withColumn("_part", F.pmod("_text", F.lit(SPREAD)).cast("int"))
            .join(boilerplate, ["_host", "line", "_part"]).select(*KEY, "line", "words"))


def apply_quality_rules(docs: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """Add the text metrics, base_failed, removed_words, kept and kept_text.

    ``removed_words`` counts words in boilerplate lines, ``kept`` is false for
    documents that fail a text rule or are depleted, and ``kept_text`` is the
    text without boilerplate lines (unchanged if it has none, NULL if NULL).

    Every row stays, also repeated ones, and equal texts of one host get equal
    results. NULL and empty texts have no words and fail. Rows with a NULL
    source form one host. Existing columns of the added names are replaced.
    """
    docs = docs.drop(*ADDED, "kept_text")
    keyed = _text_key(docs)
    texts = written(keyed.select(*KEY, _line_facts(F.col("text")).alias("facts"))
                    .dropDuplicates(KEY), "quality-texts")
    removed = (boilerplate_lines(texts, max_texts).groupBy(*KEY)
               .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("_lines")))
    out = (keyed.withColumn("_m", text_metrics(F.col("text")))
           .select(*docs.columns, *KEY, "_m.*").join(removed, KEY, "left"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    gone = F.coalesce("removed_words", F.lit(0).cast("long"))
    kept_lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(
        "_lines", F.xxhash64(words(F.lower(x)))))
    return out.select(
        *docs.columns, *METRICS, failed.alias("base_failed"), gone.alias("removed_words"),
        (~failed & (100 * gone < DEPLETED_PERCENT * F.col("n_words"))).alias("kept"),
        F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept_lines, "\n"))
        .alias("kept_text"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, without their boilerplate lines; columns unchanged.

    ``n_chars``, where present, follows the shortened text.
    """
    good = apply_quality_rules(docs).where("kept").withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        good = good.withColumn("n_chars", F.length("text").cast(kind))
    return good.select(*docs.columns)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and verdict for every document."""
    judged = apply_quality_rules(documents(spark, data_dir).select("doc_id", "source", "text"))
    return judged.select("doc_id", *ADDED)
