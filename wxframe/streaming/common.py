"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch"


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(batch_dir(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All batches written under ``root`` (only ids below ``before`` if given)."""
    if not path_exists(spark, root):  # nothing written yet; any other fault must show
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema.add(BATCH_COLUMN, "long")).parquet(root)
    if before is not None:
        df = df.where(df[BATCH_COLUMN] < before)
    return df.drop(BATCH_COLUMN)


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A parquet file stream over ``path``: a folder where files land, or a
    single file (its folder is watched, filtered to that file name)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def run_stream(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None,
               name: str | None = None):
    """Start ``foreachBatch(handler)``; ``trigger`` defaults to available-now."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
