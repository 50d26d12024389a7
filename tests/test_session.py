"""Session defaults that keep a task's share of a table small."""

from __future__ import annotations

from pyspark.sql import functions as F

from wxframe.session import apply_defaults


def test_large_files_are_read_in_small_shares(spark, tmp_path):
    path = str(tmp_path / "values")
    spark.range(0, 10_000_000, 1, 1).select(F.rand(1).alias("v")).write.parquet(path)
    apply_defaults(spark)
    # About 80 MB: four cores alone would get four shares of 20 MB.
    assert spark.read.parquet(path).rdd.getNumPartitions() >= 5
