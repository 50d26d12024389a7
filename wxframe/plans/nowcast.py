"""Nowcast: each station's next reading, predicted with saved models.

The models are fitted once and stored with their scalers and vocabulary. A
nowcast then reads only the ten newest rows of each station, so it can follow
every polling round.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.operators.modelprep import feature_array
from wxframe.plans.ingest import current_load
from wxframe.plans.models import (
    ROW_FEATURES, WINDOW, _persisted, classifier_of_series, design, likeliest_label,
    regressor_of_series, row_inputs, series_inputs,
)
from wxframe.session import apply_defaults, new_location
from wxframe.sources.tables import read_table, scan_readings

# Output column of each saved regressor.
REGRESSORS = {"temp": "temperature", "hum": "relative_humidity"}


def fit_models(readings: DataFrame, codes: DataFrame, path: str) -> None:
    """Fit the condition, temperature and humidity models and store them in ``path``."""
    rows = _persisted(series_inputs(readings, codes))
    try:
        for target in REGRESSORS.values():
            regressor_of_series(rows, target, f"{path}/{target}")
        classifier_of_series(rows, f"{path}/condition")
    finally:
        rows.unpersist()


def newest_windows(readings: DataFrame, codes: DataFrame, size: int = WINDOW) -> DataFrame:
    """The newest ``size`` rows of each station that has as many, as model input.

    Spark keeps only ``size`` rows per station and task before it shuffles.
    """
    newest_first = Window.partitionBy("station_id").orderBy(F.desc("datetime"), F.desc("id"))
    newest = (readings.withColumn("_back", F.row_number().over(newest_first))
              .where(F.col("_back") <= size).drop("_back"))
    row = F.struct("datetime", "id", "label", feature_array(ROW_FEATURES).alias("f"))
    windows = (row_inputs(newest, codes).groupBy("station_id")
               .agg(F.array_sort(F.collect_list(row)).alias("rows"))
               .where(F.size("rows") == size))
    last = F.element_at("rows", -1)
    return windows.select("station_id", last["datetime"].alias("last_datetime"),
                          last["label"].alias("prev_label"), F.col("rows.f").alias("x_end"))


def nowcast(readings: DataFrame, codes: DataFrame, model_path: str) -> DataFrame:
    """Condition, temperature and humidity of the reading after each station's newest.

    ``model_path`` is a folder written by ``fit_models``. Stations with fewer
    than ten rows are left out; missing measures take the training mean.
    """
    spark = readings.sparkSession
    out = newest_windows(readings, codes)
    for name, target in REGRESSORS.items():
        scaler = spark.read.parquet(f"{model_path}/{target}/scaler")
        model = LinearRegressionModel.load(f"{model_path}/{target}/model")
        out = (model.transform(design(out, scaler, "x_end"))
               .withColumnRenamed("prediction", name).drop("features"))
    folder = f"{model_path}/condition"
    # Bounded by the code dictionary (a few dozen labels).
    labels = sorted(r.label for r in spark.read.parquet(f"{folder}/vocabulary").collect())
    inputs = design(out, spark.read.parquet(f"{folder}/scaler"), "x_end", labels)
    model = spark.read.parquet(f"{folder}/model")
    return likeliest_label(model, inputs, vector_to_array("features"), "desc").select(
        "station_id", "last_datetime", "desc", "temp", "hum")


def nowcast_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each station's next reading, from stored rows and newly landed polls.

    Without ``model_path`` the models are first fitted on the stored readings.
    """
    apply_defaults(spark)
    readings = scan_readings(spark, data_dir)
    codes, polls, polls_b, stations = [
        read_table(spark, data_dir, name)
        for name in ("condition_codes", "primary_polls", "precip_polls", "stations")]
    if model_path is None:
        model_path = new_location(spark, "models")
        fit_models(readings, codes, model_path)
    landed = current_load(polls, polls_b, stations, readings)
    return nowcast(readings.unionByName(landed), codes, model_path)
