"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, data_dir) that works on all documents
the stage before kept. Stages are stored one by one in the run's folder, so a failed
run can start again at the stage that failed.

1. quality rules: drop documents that fail a text rule or are mostly boilerplate,
   and cut boilerplate lines from the others;
2. toxicity: drop documents predicted toxic;
3. near duplicates: keep one document of each group of near copies;
4. source mixing: thin out sources to their target weights;
5. tokens: encode the texts and check them by decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxframe.llm import bytebpe, mixing, quality, simhash, toxicity
from wxframe.llm.common import documents
from wxframe.session import new_location


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def toxicity_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_copy_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.thin_sources(docs)


def token_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bytebpe.token_digests(docs, bytebpe.vocabulary_path())


STAGES = [
    ("quality rules", quality_stage),
    ("toxicity", toxicity_stage),
    ("near duplicates", near_copy_stage),
    ("source mixing", mixing_stage),
    ("byte-level tokens", token_stage),
]


def stored(folder: str, stage: str) -> str:
    """Where a run keeps the result of a stage."""
    return f"{folder}/{stage.replace(' ', '-')}"


def run(spark: SparkSession, data_dir: str, folder: str | None = None,
        start: str = STAGES[0][0], earlier: str | None = None) -> DataFrame:
    """Token counts and digests of the documents that pass all stages.

    Every stage's result is kept in ``folder``, which must be new (default: one in the
    shared storage). To go on after a failure, give the failed run's folder as ``earlier``
    and the name of the stage to ``start`` at.
    """
    names = [name for name, _ in STAGES]
    folder, first = folder or new_location(spark, "corpus"), names.index(start)
    docs = spark.read.parquet(stored(earlier, names[first - 1])) if first else documents(spark, data_dir)
    for name, stage in STAGES[first:]:
        stage(spark, docs, data_dir).write.mode("errorifexists").parquet(stored(folder, name))
        docs = spark.read.parquet(stored(folder, name))
    return docs
