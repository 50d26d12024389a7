"""Shards by rendezvous hashing.

Every record key scores every shard; the highest score wins. A key's shard thus
depends only on the key and the shards, and a new shard takes records only into
itself: no record moves between old shards. Weights scale a shard's share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.llm.common import documents

SHARDS = 40
# Bytes a record takes beside its text.
RECORD_BYTES = 16
# Rows numbered together by one task, on average.
BLOCK_ROWS = 50_000


def _score(key: Column, shard: int, weight: float) -> Column:
    """Weighted score of one shard: uniform hash u gives -weight / ln(u).

    The top 53 bits of the hash make u, so that it is exact in a double.
    """
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
    return -F.lit(float(weight)) / F.log((bits + 0.5) / F.lit(float(1 << 53)))


def _best(key: Column, weights: Sequence[float]) -> Column:
    """Struct of the winning score and shard; a lower shard wins a tie."""
    scored = [F.struct(_score(key, s, w).alias("score"), F.lit(-s).alias("minus_shard"))
              for s, w in enumerate(weights) if w > 0]
    return F.array_max(F.array(*scored))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (0-based) of a key among shards with the given weights."""
    return -_best(key, weights)["minus_shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add shard, slot and grown_shard to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard``
    is the row's shard if one more shard of average weight were added. Rows
    with equal keys share a shard, rows without a key too. Existing columns of
    these names are replaced.

    Slots need no task that sees a whole shard: rows are numbered within
    hash blocks of a shard, and the counts of the blocks before are added.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    extra = sum(weights) / len(weights)
    df = df.drop("shard", "slot", "grown_shard")
    columns = df.columns
    blocks = F.lit(max(1, df.count() // (len(weights) * BLOCK_ROWS) + 1))
    spread = df.withColumns({
        "_best": _best(F.col(key), weights),
        # Rows with one key may be many, so all columns decide the block.
        "_block": F.pmod(F.xxhash64(*[F.col(c) for c in columns], F.lit(7)), blocks),
    }).select(
        *columns, "_block", (-F.col("_best.minus_shard")).alias("shard"),
        F.when(_score(F.col(key), len(weights), extra) > F.col("_best.score"), len(weights))
        .otherwise(-F.col("_best.minus_shard")).alias("grown_shard"))
    order = Window.partitionBy("shard").orderBy("_block")
    before = (spread.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
              .select("shard", "_block",
                      (F.sum("_rows").over(order) - F.col("_rows")).alias("_before")))
    within = Window.partitionBy("shard", "_block").orderBy(*[F.col(c) for c in columns])
    return (spread.withColumn("_row", F.row_number().over(within))
            .join(before, ["shard", "_block"])
            .select(*columns, "shard", (F.col("_before") + F.col("_row") - 1).alias("slot"),
                    "grown_shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its doc_id.

    Returns doc_id, size (UTF-8 bytes plus a fixed record overhead), text_crc32,
    law, shard, slot and grown_shard. The law is always ``key``: id and shard
    count alone decide. NULL texts count as empty. Each row is placed, repeated
    rows beside each other; other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long")
                       .alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, "doc_id", [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                         F.col("shard").cast("int"), F.col("slot").cast("long"),
                         F.col("grown_shard").cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_documents(documents(spark, data_dir))
