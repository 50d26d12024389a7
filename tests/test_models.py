"""Model jobs: quality against simple baselines, gradient check of the
recurrent network, and the seven-day forecast's shape and backtest."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from wxframe.plans import models as M
from wxframe.plans import publish as pub
from wxframe.plans.forecasts import daily_last
from wxframe.sources.tables import read_table, scan_readings


def _train_mean(spark, data_dir, target):
    r = scan_readings(spark, data_dir)
    codes = read_table(spark, data_dir, "condition_codes")
    s = M.sequence_samples(r, codes).where((F.col("seq") > M.WINDOW) & (F.col("split") == "train"))
    return s.agg(F.avg(target)).first()[0]


@pytest.mark.parametrize("job,target", [(M.fit_temperature_regressor_job, "temperature"),
                                        (M.fit_humidity_regressor_job, "relative_humidity")])
def test_regressors_beat_the_training_mean(spark, small_dir, job, target):
    out = job(spark, small_dir)
    mean = _train_mean(spark, small_dir, target)
    row = out.agg(F.avg((F.col("predicted") - F.col("actual")) ** 2).alias("mse"),
                  F.avg((F.lit(mean) - F.col("actual")) ** 2).alias("base"),
                  F.countDistinct("predicted").alias("distinct")).first()
    assert row["mse"] < row["base"]
    assert row["distinct"] > 1


def test_classifier_close_to_majority_or_better(spark, small_dir):
    out = M.fit_condition_classifier_job(spark, small_dir)
    r = scan_readings(spark, small_dir)
    codes = read_table(spark, small_dir, "condition_codes")
    train = M.sequence_samples(r, codes).where(
        (F.col("seq") > M.WINDOW) & (F.col("split") == "train") & F.col("label").isNotNull())
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    row = out.agg(F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("acc"),
                  F.avg((F.lit(majority) == F.col("actual")).cast("double")).alias("base")).first()
    assert row["acc"] >= row["base"] - 0.02
    seen = {x[0] for x in train.select("label").distinct().collect()}
    assert {x[0] for x in out.select("predicted").distinct().collect()} <= seen


def test_batch_predict_scores_every_window(spark, small_dir):
    out = M.batch_predict_job(spark, small_dir)
    r = scan_readings(spark, small_dir)
    per_station = r.groupBy("station_id").count().collect()
    assert out.count() == sum(max(c["count"] - 9, 0) for c in per_station)
    assert out.where(F.col("predicted").isNull() | F.isnan("predicted")).count() == 0


def test_forecast_publish_shape_and_backtest(spark, small_dir):
    r = scan_readings(spark, small_dir)
    codes = read_table(spark, small_dir, "condition_codes")
    out = pub.forecast_publish_job(spark, small_dir)
    days = daily_last(r).groupBy("station_id").count().where(F.col("count") >= pub.DAYS)
    assert out.count() == 7 * days.count()
    assert out.where(F.col("temp").isNull() | F.col("hum").isNull() | F.col("desc").isNull()
                     ).count() == 0
    as_of = r.groupBy("station_id").agg(F.to_date(F.max("datetime")).alias("as_of"))
    cut = r.join(as_of, "station_id").where(
        F.to_date("datetime") <= F.date_sub("as_of", 7)).drop("as_of")
    fc = pub.forecast(cut, codes)
    actual = daily_last(r).select("station_id", F.col("day").alias("date"),
                                  F.col("temperature").alias("actual"))
    mean = daily_last(cut).agg(F.avg("temperature")).first()[0]
    row = fc.join(actual, ["station_id", "date"]).where(F.col("actual").isNotNull()).agg(
        F.avg((F.col("temp") - F.col("actual")) ** 2).alias("mse"),
        F.avg((F.lit(mean) - F.col("actual")) ** 2).alias("base")).first()
    assert row["mse"] < row["base"]


def test_rows_scaled_before_windows_give_the_scaled_windows(spark, small_dir):
    r = scan_readings(spark, small_dir)
    codes = read_table(spark, small_dir, "condition_codes")
    raw = M.sequence_samples(r, codes).where(F.col("seq") > M.WINDOW)
    scaler = M.fit_row_scaler(raw)
    expected = raw.crossJoin(scaler).select("id", M.scaled_window("x_prev").alias("x"))
    got = M.sequence_samples(r, codes, scaler=scaler).where(F.col("seq") > M.WINDOW)
    both = expected.join(got, "id").select("x", "x_prev").collect()
    assert len(both) == raw.count() > 0
    assert np.allclose([b.x for b in both], [b.x_prev for b in both], rtol=0, atol=1e-12)


def test_forecast_inputs_are_computed_once_and_placed_by_horizon(spark):
    samples = spark.createDataFrame([([[10.0, 50.0], [None, 100.0]], "Rain")],
                                    "x array<array<double>>, label string")
    scaler = spark.createDataFrame([(15.0, 60.0, 10.0, 50.0, 20.0, 100.0)],
                                   ["m0", "m1", "lo0", "lo1", "hi0", "hi1"])
    inputs = pub._with_inputs(samples, scaler, ["Fog", "Rain"])
    values = [0.0, 0.0, 0.5, 1.0, 0.0, 1.0, 1.0]
    assert inputs.first().inputs == values
    at = inputs.withColumn("h", F.lit(2)).select(
        pub._vector(len(values), 3).alias("blocks"),
        pub._vector(len(values), 3, blocks=False).alias("compact")).first()
    assert at.blocks.toArray().tolist() == [0.0] * 7 + values + [0.0] * 7
    assert at.compact.toArray().tolist() == values + [0.0, 1.0, 0.0]


def test_forecast_fits_take_only_the_block_of_a_rows_horizon(spark):
    values = [0.5, 0.0, -2.0, 1.0]
    rows = spark.createDataFrame([(values, h) for h in (1, 2, 3)], "inputs array<double>, h int")
    got = pub._sparse_blocks(rows.select("*", pub._input_vector(4)), 3).select(
        "h", "features", pub._vector(4, 3).alias("dense")).collect()
    assert len(got) == 3
    for row in got:
        assert row.features.toArray().tolist() == row.dense.toArray().tolist()
        assert row.features.numNonzeros() == len(row.features.values) == 3
