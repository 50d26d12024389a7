"""The corpus pipeline as a whole: what it keeps, and going on after a failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_a_failed_run_goes_on_at_its_stage(spark, small_dir, tmp_path, monkeypatch):
    failed, second = str(tmp_path / "failed"), str(tmp_path / "second")
    stages = list(corpus_pipeline.STAGES)

    def broken(spark, docs, data_dir):  # breaks off while its result is written
        return docs.select(F.raise_error(F.lit("made-up failure")).alias("n"))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:4], (stages[4][0], broken)])
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run(spark, small_dir, failed)
    # The stages before are stored and are not run again.
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*[(name, broken) for name, _ in stages[:4]], stages[4]])
    tokens = corpus_pipeline.run(spark, small_dir, second, stages[4][0], failed)

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    folders = [failed] * 4 + [second]
    kept = [spark.read.parquet(corpus_pipeline.stored(folder, name))
            for folder, (name, _) in zip(folders, stages)]
    counts = [docs.count(), *[k.count() for k in kept]]
    assert counts == sorted(counts, reverse=True) and counts[-1] == counts[-2] > 0
    assert all(k.columns == docs.columns for k in kept[:4])
    assert tokens.count() == counts[-1] and tokens.where("n_tokens = 0").count() == 0
    with pytest.raises(ValueError):
        corpus_pipeline.run(spark, small_dir, start="no such stage")
