"""Streams give the batch result, also when stopped and restarted."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same
from wxframe.plans.ingest import current_load_job
from wxframe.sources.tables import read_table
from wxframe.streaming import features as sf
from wxframe.streaming import ingest as si


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, in key order, into ``folder``."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_feature_stream_restart_equals_batch(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-features-")
    landing, sink = os.path.join(base, "in"), os.path.join(base, "out")
    readings = read_table(spark, small_dir, "readings")
    cut = readings.approxQuantile("id", [0.5], 0.0)[0]
    first, second = readings.where(F.col("id") <= cut), readings.where(F.col("id") > cut)
    os.makedirs(landing)
    first.coalesce(1).write.parquet(os.path.join(landing, "a"))
    sf.start_feature_stream(spark, landing + "/*", sink).awaitTermination()
    second.coalesce(1).write.parquet(os.path.join(landing, "b"))
    sf.start_feature_stream(spark, landing + "/*", sink).awaitTermination()
    assert_same(sf.streamed_features(spark, sink), small_dir, sf.STREAM_FEATURES_SQL)


def test_ingest_stream_restart_adds_nothing_twice(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-ingest-")
    landing, sink = os.path.join(base, "in"), os.path.join(base, "out")
    polls = read_table(spark, small_dir, "primary_polls")
    os.makedirs(landing)
    polls.coalesce(1).write.parquet(os.path.join(landing, "a"))
    si.start_ingest_stream(spark, landing + "/*", small_dir, sink).awaitTermination()
    polls.coalesce(1).write.parquet(os.path.join(landing, "b"))
    si.start_ingest_stream(spark, landing + "/*", small_dir, sink).awaitTermination()
    got = si.ingested_rows(spark, sink).select(*si.OUTPUT)
    expected = current_load_job(spark, small_dir).select(*si.OUTPUT)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert_same(got, small_dir, si.STREAM_INGEST_DEDUP_SQL)
