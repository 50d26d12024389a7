"""Published forecasts and saved models serve the jobs that come after them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from wxframe.plans import models as M
from wxframe.plans.forecasts import forecast_lookup
from wxframe.plans.publish import forecast_backtest_job, publish
from wxframe.sources.forecasts import read_published, write_forecast_csv
from wxframe.sources.tables import read_table, scan_readings, table_path
from wxframe.streaming.forecast import start_refresh_stream

DAY = dt.date(2024, 7, 1)


def _forecast(spark, temp, stations=(1, 2)):
    return spark.createDataFrame(
        [(s, DAY + dt.timedelta(days=i), "Clear sky", temp + i, 50.0, i)
         for s in stations for i in range(7)],
        "station_id long, date date, desc string, temp double, hum double, line_no int")


def test_lookup_reads_the_newest_complete_forecast(spark, small_dir, tmp_path):
    codes = read_table(spark, small_dir, "condition_codes")
    path = str(tmp_path / "published")
    publish(_forecast(spark, 10.0), path)
    publish(_forecast(spark, 20.0, stations=(1,)), path)
    # A run that stopped before it was entered stays unseen.
    write_forecast_csv(_forecast(spark, 30.0).withColumn("date", F.col("date").cast("string")),
                       f"{path}/run-29990101T000000000000")
    lines = read_published(spark, path)
    assert lines.count() == 7
    assert [r.line_no for r in lines.orderBy("date").collect()] == list(range(7))
    card = forecast_lookup(lines, codes, DAY + dt.timedelta(days=2)).collect()
    assert [(r.station_id, r.date_text, r.temp) for r in card] == [(1, "03-07-2024", 22.0)]


def test_rejected_forecast_leaves_the_earlier_one(spark, tmp_path):
    path = str(tmp_path / "published")
    publish(_forecast(spark, 10.0), path)
    with pytest.raises(ValueError):
        publish(_forecast(spark, 20.0).withColumn("date", F.lit(None).cast("date")), path)
    assert read_published(spark, path).agg(F.min("temp")).first()[0] == 10.0


def test_saved_regressor_scores_without_training(spark, small_dir, tmp_path, monkeypatch):
    readings = scan_readings(spark, small_dir)
    codes = read_table(spark, small_dir, "condition_codes")
    path = str(tmp_path / "model")
    held_out = M.fit_window_regressor(readings, codes, "temperature", path)
    monkeypatch.setattr(M, "fit_regressor", None)
    scores = M.batch_predict_job(spark, small_dir, path)
    # The window before a held-out reading gets the prediction made for that reading.
    order = M.sequence_samples(readings, codes, prev=False).select("id", "station_id", "seq")
    ahead = (held_out.join(order, ["id", "station_id"])
             .select("station_id", (F.col("seq") - 1).alias("seq"), F.col("predicted").alias("p")))
    both = (scores.join(order.withColumnRenamed("id", "last_id"), ["last_id", "station_id"])
            .join(ahead, ["station_id", "seq"]))
    row = both.agg(F.count("p").alias("n"), F.max(F.abs(F.col("p") - F.col("predicted")))
                   .alias("gap")).first()
    assert row["n"] == held_out.count() > 0
    assert row["gap"] < 1e-9


def test_selected_features_keep_their_order(spark, small_dir, tmp_path):
    values = {"relative_humidity": 50.0, "apparent_temperature": None, "precipitation": 0.0,
              "pressure": float("nan"), "wind_speed": 3.5, "wind_direction": 270.0,
              "weather_code": 3, "temperature": 20.0, "id": 1, "station_id": 9}
    stored = read_table(spark, small_dir, "readings")
    stored.limit(1).withColumns({name: F.lit(v).cast(stored.schema[name].dataType)
                                 for name, v in values.items()}).write.parquet(
        table_path(str(tmp_path), "readings"))
    got = M.select_features_job(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(1, 9, [50.0, None, 0.0, None, 3.5, 270.0, 3.0], 20.0)]


def test_model_matrix_fills_backward_and_keeps_every_reading(spark, small_dir):
    readings = scan_readings(spark, small_dir)
    got = M.model_matrix_job(spark, small_dir)
    assert len(got.columns) == len(M.KEYS) + 43
    filled = {r.id: r.temperature for r in got.select("id", "temperature").collect()}
    assert len(filled) == readings.count()
    later = {}
    gaps = 0
    for r in readings.orderBy(F.desc("datetime"), F.desc("id")).select(
            "id", "station_id", "temperature").collect():
        gaps += r.temperature is None
        if r.temperature is not None:
            later[r.station_id] = r.temperature
        assert filled[r.id] == later.get(r.station_id)
    assert gaps > 0


def test_backtest_beats_the_training_mean(spark, small_dir):
    got = forecast_backtest_job(spark, small_dir).collect()
    assert got and all(1 <= r.days <= 7 for r in got)
    assert sum(r.temp_mse for r in got) < sum(r.mean_temp_mse for r in got)


def test_refresh_stream_publishes_once_per_batch(spark, small_dir, tmp_path):
    sink = str(tmp_path / "sink")
    start_refresh_stream(spark, table_path(small_dir, "primary_polls"), small_dir, sink,
                         trigger={"availableNow": True}).awaitTermination()
    latest = spark.read.parquet(f"{sink}/forecasts")
    published = read_published(spark, f"{sink}/published")
    columns = ["station_id", F.col("date").cast("string"), "desc", "temp", "hum"]
    assert latest.count() == published.count() > 0
    assert latest.select(*columns).exceptAll(published.select(*columns)).count() == 0
