"""Model jobs: encoders, scaling, the model matrix, sequence models and metrics.

Sequence samples are ten consecutive readings of a station and the next
reading's target, pooled over all stations. The fits store each reading once, in
series order (no task holds a whole station), and tasks slide the windows over
their rows. Only vocabularies, scaler bounds, sums and model weights reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wxframe.functions import calendar_parts, cyclical_time, hour_period, wind_components
from wxframe.operators import windows as W
from wxframe.operators.aggregates import attach_period_stat, period_stats
from wxframe.operators.linear import equivalent_rows, fit_classes, moments
from wxframe.operators.lookups import MODEL_VARIANT, describe_weather_code
from wxframe.operators.modelprep import (
    apply_minmax, decode_labels, encode_labels, feature_array, fit_minmax, fit_vocabulary,
    one_hot_period,
)
from wxframe.operators.series import HALO, OFFSET, RN, TOTAL, series_apply, series_rows
from wxframe.plans.features import DERIVED_COLUMNS, derived_features
from wxframe.plans.sqltext import CLEAN_READINGS, PERIOD, SERIES_WINDOW
from wxframe.session import apply_defaults, new_location
from wxframe.sources.tables import read_table, scan_readings

KEYS = ["id", "station_id", "datetime"]
WINDOW = 10

# Per-reading inputs of the sequence models, in vector order.
ROW_FEATURES = ["temperature", "relative_humidity", "apparent_temperature", "precipitation",
                "pressure", "wind_speed", "wind_direction_sin", "wind_direction_cos",
                "hour_sin", "hour_cos"]


def _readings_and_codes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    apply_defaults(spark)
    return scan_readings(spark, data_dir), read_table(spark, data_dir, "condition_codes")


# ---- encoders and scaling --------------------------------------------------

def one_hot_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part of day as three indicator columns (Afternoon is the dropped level)."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS)
    out = one_hot_period(r.withColumn("hour_period", hour_period("datetime")))
    return out.select(*KEYS, "hour_period_Evening", "hour_period_Morning", "hour_period_Night")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    r, codes = _readings_and_codes(spark, data_dir)
    return describe_weather_code(r.select(*KEYS, "weather_code"), codes, MODEL_VARIANT)


def label_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition labels numbered in sorted order; the vocabulary is stored."""
    labelled = _labelled(spark, data_dir)
    vocab = fit_vocabulary(labelled, "weather_description")
    path = new_location(spark, "label_vocabulary")
    vocab.write.mode("errorifexists").parquet(path)
    vocab = spark.read.parquet(path)
    return encode_labels(labelled, vocab, "weather_description", "label_index").select(
        *KEYS, "weather_description", "label_index")


def label_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class numbers turned back into labels with the fitted vocabulary.

    The class numbers to decode are each reading's own label number shifted
    by one (mod the vocabulary size), so every entry is exercised.
    """
    labelled = _labelled(spark, data_dir)
    vocab = fit_vocabulary(labelled, "weather_description")
    size = vocab.agg(F.count(F.lit(1)).alias("_k"))
    encoded = encode_labels(labelled, vocab, "weather_description", "label_index")
    shifted = (encoded.crossJoin(F.broadcast(size))
               .withColumn("class_index", ((F.col("label_index") + 1) % F.col("_k")).cast("int")))
    return decode_labels(shifted, vocab, "class_index", "label").select("id", "class_index",
                                                                        "label")


SCALED = ["temperature", "relative_humidity", "apparent_temperature", "pressure", "wind_speed"]


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five measures scaled to [0, 1] with bounds fitted on the whole table.

    The fitted bounds are stored for scoring.
    """
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, *SCALED)
    path = new_location(spark, "minmax_bounds")
    fit_minmax(r, SCALED).write.mode("errorifexists").parquet(path)
    return apply_minmax(r, spark.read.parquet(path), SCALED).select(*KEYS, *SCALED)


SELECTED = ["relative_humidity", "apparent_temperature", "precipitation", "pressure", "wind_speed",
            "wind_direction", "weather_code"]


def select_features(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """The explicit feature list as one array, and the target as ``label``."""
    return df.select("id", "station_id", feature_array(features).alias("features"),
                     F.col(target).alias("label"))


def select_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature array and label for the temperature target."""
    apply_defaults(spark)
    return select_features(scan_readings(spark, data_dir), SELECTED, "temperature")


# ---- model matrix ----------------------------------------------------------

MATRIX_MEASURES = ["temperature", "relative_humidity", "apparent_temperature", "precipitation",
                   "snowfall", "pressure", "wind_speed", "wind_direction"]


def model_matrix(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Keys plus 43 model columns per reading, backward filled per station.

    8 measures, 22 derived features (all but part of day), the part-of-day
    humidity/temperature midpoint, 3 one-hot parts of day, 5 calendar parts
    and 4 cyclical encodings.
    """
    feats = derived_features(readings.select(*KEYS, *MATRIX_MEASURES, "weather_code",
                                             "max_temperature", "min_temperature", "sunrise",
                                             "sunset"),
                             codes, MODEL_VARIANT)
    stats = period_stats(readings.select("station_id", "datetime", "temperature",
                                         "relative_humidity"))
    feats = attach_period_stat(feats, stats).withColumn("_at", F.col("datetime"))
    derived = [c for c in DERIVED_COLUMNS if c != "hour_period"]
    # Wind components and times follow from one filled column each.
    wind = dict(zip(("wind_direction_sin", "wind_direction_cos"), wind_components("wind_direction")))
    filled = [*MATRIX_MEASURES, *[c for c in derived if c not in wind], "mean_humidity_temp", "_at"]
    matrix = W.backward_fill(feats.select(*KEYS, *filled), filled).withColumns(
        {**wind, **calendar_parts("_at"), **cyclical_time("_at"),
         "hour_period": hour_period("datetime")})
    return one_hot_period(matrix).select(
        *KEYS, *MATRIX_MEASURES, *derived, "mean_humidity_temp",
        *[f"hour_period_{p}" for p in ("Evening", "Morning", "Night")],
        "year", "month", "day", "weekday", "hour", "hour_sin", "hour_cos", "month_sin", "month_cos")


def model_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43-column model matrix of every reading."""
    r, codes = _readings_and_codes(spark, data_dir)
    return model_matrix(r, codes)


# ---- sequence samples ------------------------------------------------------

def row_inputs(readings: DataFrame, codes: DataFrame) -> DataFrame:
    s, c = wind_components("wind_direction")
    cyc = cyclical_time("datetime")
    r = readings.select(*KEYS, "temperature", "relative_humidity", "apparent_temperature",
                        "precipitation", "pressure", "wind_speed", "weather_code",
                        s.alias("wind_direction_sin"), c.alias("wind_direction_cos"),
                        cyc["hour_sin"].alias("hour_sin"), cyc["hour_cos"].alias("hour_cos"))
    return describe_weather_code(r, codes, MODEL_VARIANT, out="label")


def sequence_samples(readings: DataFrame, codes: DataFrame, size: int = WINDOW,
                     share: float = W.TRAIN_SHARE, prev: bool = True,
                     end: bool = False, scaler: DataFrame | None = None) -> DataFrame:
    """Per reading: the ``size`` rows before it (``x_prev``) and the ``size`` rows
    ending at it (``x_end``), with the split of the reading by its position.

    ``x_prev`` with this row as target is a training/test sample; ``x_end`` is
    the window to score for the next, unseen reading. Only the requested
    windows are built: each multiplies the data by ``size``. With a ``scaler`` every
    row's features are scaled and filled once, before ten windows repeat them, and
    the windows are flat arrays.
    """
    rows = row_inputs(readings, codes)
    if scaler is None:
        rows = rows.withColumn("f", feature_array(ROW_FEATURES))
    else:
        rows = rows.crossJoin(F.broadcast(scaler)).select(
            *KEYS, "temperature", "relative_humidity", "label", scaled_row().alias("f"))

    def compute(frame, w, _wd):
        seq = F.col(OFFSET) + F.col(RN)
        n_train = F.floor(F.col(TOTAL) * F.lit(share))
        cols = {
            "seq": seq,
            "split": F.when(seq <= n_train, "train").otherwise("test"),
        }
        if prev or end:
            cols["prev_label"] = F.lag("label").over(w)
        frame = frame.withColumns(cols)
        windows = {}
        if prev:
            windows["x_prev"] = W.window_of_rows(F.col("f"), w, -size, -1)
        if end:
            windows["x_end"] = W.window_of_rows(F.col("f"), w, -(size - 1), 0)
        if scaler is not None:
            windows = {name: F.flatten(x) for name, x in windows.items()}
        return frame.withColumns(windows)

    lookback = size if prev or end else 0
    return series_apply(rows, compute, lookback=lookback, offsets=True, totals=True).drop(
        OFFSET, TOTAL)


def fit_row_scaler(samples: DataFrame) -> DataFrame:
    """Mean, minimum and span of each row feature over training rows (one row)."""
    n = len(ROW_FEATURES)
    train = samples.where(F.col("split") == "train")
    stats = train.agg(
        F.array(*[F.avg(F.get("f", F.lit(i))) for i in range(n)]).alias("f_mean"),
        F.array(*[F.min(F.get("f", F.lit(i))) for i in range(n)]).alias("f_min"),
        F.array(*[F.max(F.get("f", F.lit(i))) for i in range(n)]).alias("f_max"))
    span = F.transform(F.arrays_zip("f_min", "f_max"),
                       lambda z: F.when((z["f_max"] - z["f_min"]) > 0, z["f_max"] - z["f_min"])
                       .otherwise(F.lit(1.0)))
    return stats.select(F.transform("f_mean", lambda v: F.coalesce(v, F.lit(0.0))).alias("f_mean"),
                        F.transform("f_min", lambda v: F.coalesce(v, F.lit(0.0))).alias("f_min"),
                        span.alias("f_span"))


def scaled_row() -> Column:
    """Scale the features of one row like ``scaled_window`` (needs the scaler columns)."""
    def one(i, name):
        lo, span, mean = [F.get(c, F.lit(i)) for c in ("f_min", "f_span", "f_mean")]
        return F.coalesce((F.col(name).cast("double") - lo) / span, (mean - lo) / span)
    return F.array(*[one(i, name) for i, name in enumerate(ROW_FEATURES)])


def scaled_window(x: str, n: int = len(ROW_FEATURES)) -> Column:
    """Flatten a window of row features, scale with the fitted bounds and fill
    missing values with the scaled training mean (needs the scaler columns)."""
    def one(v, i):
        k = i % n
        lo, span, mean = F.get("f_min", k), F.get("f_span", k), F.get("f_mean", k)
        return F.coalesce((v - lo) / span, (mean - lo) / span)
    return F.transform(F.flatten(F.col(x)), one)


def _one_hot(col: str, labels: list[str]) -> Column:
    return F.array(*[F.when(F.col(col) == F.lit(lab), 1.0).otherwise(0.0) for lab in labels])


def with_features(samples: DataFrame, x: Column, labels: list[str] | None = None) -> DataFrame:
    """Add the model input vector ``features``: the scaled window ``x`` and, with
    ``labels``, the newest input row's label as indicators."""
    parts = F.concat(x, _one_hot("prev_label", labels)) if labels else x
    return samples.withColumn("features", array_to_vector(parts))


def design(samples: DataFrame, scaler: DataFrame, x: str,
           labels: list[str] | None = None) -> DataFrame:
    """Add ``features`` built from a window ``x`` that is not scaled yet."""
    return with_features(samples.crossJoin(F.broadcast(scaler)), scaled_window(x), labels).drop(
        "f_mean", "f_min", "f_span")


def series_inputs(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Model inputs of every reading in series order, for ``sliding_windows``.

    The ten rows before a reading directly precede it. Where another task holds them they
    are repeated as rows without ``seq``, the reading's position in its station's series.
    """
    frame = series_rows(row_inputs(readings, codes), lookback=WINDOW, offsets=True, totals=True)
    seq = F.when(~F.col(HALO), F.col(OFFSET) + F.col(RN))
    train = seq <= F.floor(F.col(TOTAL) * F.lit(W.TRAIN_SHARE))
    return frame.select("id", "station_id", F.coalesce(seq, F.lit(0)).alias("seq"),
                        F.when(train, "train").otherwise("test").alias("split"),
                        "label", *ROW_FEATURES)


def save_scaler(rows: DataFrame, target: str, path: str) -> np.ndarray:
    """Fit the scaler on the samples of ``series_inputs`` that have ``target`` and save it."""
    samples = rows.where((F.col("seq") > WINDOW) & F.col(target).isNotNull())
    fit_row_scaler(samples.select("split", feature_array(ROW_FEATURES).alias("f"))).write.parquet(
        f"{path}/scaler")
    return load_scaler(rows.sparkSession, path)


def load_scaler(spark: SparkSession, path: str) -> np.ndarray:
    """Mean, minimum and span (rows) of each row feature, as saved in ``path``."""
    return np.array(spark.read.parquet(f"{path}/scaler").select("f_mean", "f_min", "f_span").first())


def scaled_batches(batches: Iterable[pa.RecordBatch], scaler: np.ndarray
                   ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch of ``series_inputs`` with the scaled features of the ten rows before it
    and its own. Missing values take the training mean."""
    mean, low, span = scaler
    n = len(ROW_FEATURES)
    before = np.zeros((WINDOW, n))
    for batch in batches:
        f = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in ROW_FEATURES])
        f = np.vstack([before, (np.where(np.isnan(f), mean, f) - low) / span])
        before = f[-WINDOW:]
        yield batch, f


def windows_of(f: np.ndarray) -> np.ndarray:
    """All windows of ten consecutive rows of ``f``, oldest first, as views of it."""
    n = len(ROW_FEATURES)
    return np.lib.stride_tricks.sliding_window_view(f.ravel(), WINDOW * n)[::n]


def sliding_windows(batches: Iterable[pa.RecordBatch], scaler: np.ndarray
                    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch of ``series_inputs`` with the scaled windows around its rows.

    Window ``i`` holds the ten rows before row ``i``, window ``i + 1`` the ten ending at it.
    """
    for batch, f in scaled_batches(batches, scaler):
        yield batch, windows_of(f)


def _chosen(batch: pa.RecordBatch, first: int, split: str | None = None) -> np.ndarray:
    """Which rows have a position from ``first`` on and belong to ``split``."""
    chosen = batch["seq"].to_numpy() >= first
    return chosen & (batch["split"].to_numpy(zero_copy_only=False) == split) if split else chosen


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fit_regressor(rows: DataFrame, target: str, scaler: np.ndarray) -> LinearRegressionModel:
    """Linear model of ``target`` on the scaled training windows of ``series_inputs``."""
    def samples(batches):
        for batch, x in sliding_windows(batches, scaler):
            y = batch[target].to_numpy(zero_copy_only=False)
            use = _chosen(batch, WINDOW + 1, "train") & ~np.isnan(y)
            yield x[:-1][use], y[use]

    total = moments(rows, samples, WINDOW * len(ROW_FEATURES))
    lr = LinearRegression(featuresCol="features", labelCol=target, solver="normal",
                          regParam=1e-3, elasticNetParam=0.0)
    return lr.fit(equivalent_rows(rows.sparkSession, total, target))


def _scored(rows: DataFrame, scaler: np.ndarray, model: LinearRegressionModel,
            first: int, ahead: int, split: str | None = None) -> DataFrame:
    """``rows`` from position ``first`` on with ``predicted`` from the window ``ahead``:
    0 for the one before the row, 1 for the one that ends at it."""
    weights, intercept = model.coefficients.toArray(), model.intercept

    def score(batches):
        for batch, x in sliding_windows(batches, scaler):
            use = _chosen(batch, first, split)
            predicted = x[ahead:len(use) + ahead][use] @ weights + intercept
            yield batch.filter(pa.array(use)).append_column("predicted", pa.array(predicted))

    return rows.mapInArrow(score, StructType([*rows.schema, StructField("predicted", DoubleType())]))


def _vocabulary(df: DataFrame, col: str) -> list[str]:
    # Bounded by the code dictionary (a few dozen labels).
    return [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct()
            .orderBy(col).collect()]


def fit_window_regressor(readings: DataFrame, codes: DataFrame, target: str,
                         path: str) -> DataFrame:
    """Fit ``target`` of the next reading on the ten before it; hold-out predictions.

    The scaler, the model and the predictions are saved in ``path``, a new folder.
    """
    return _with_series(readings, codes, lambda rows: regressor_of_series(rows, target, path))


def _with_series(readings: DataFrame, codes: DataFrame, fit: Callable[[DataFrame], DataFrame]
                 ) -> DataFrame:
    """What ``fit`` returns for the ``series_inputs``, which are stored meanwhile."""
    rows = _persisted(series_inputs(readings, codes))
    try:
        return fit(rows)
    finally:
        rows.unpersist()


def regressor_of_series(rows: DataFrame, target: str, path: str) -> DataFrame:
    """``fit_window_regressor`` on stored ``series_inputs``."""
    scaler = save_scaler(rows, target, path)
    model = fit_regressor(rows, target, scaler)
    model.write().save(f"{path}/model")
    test = _scored(rows, scaler, model, WINDOW + 1, 0, "test").where(F.col(target).isNotNull())
    test.select("id", "station_id", F.col(target).alias("actual"), "predicted").write.parquet(
        f"{path}/test_predictions")
    return rows.sparkSession.read.parquet(f"{path}/test_predictions")


def predict_windows(readings: DataFrame, codes: DataFrame, path: str) -> DataFrame:
    """Score every ten-reading window with the regressor saved in ``path``.

    Each window is keyed by its last reading; the newest ones, whose next
    reading is yet to come, are included.
    """
    rows = series_inputs(readings, codes)
    scaler = load_scaler(readings.sparkSession, path)
    scored = _scored(rows, scaler, LinearRegressionModel.load(f"{path}/model"), WINDOW, 1)
    return scored.select("station_id", F.col("id").alias("last_id"), "predicted")


def _regression_job(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    r, codes = _readings_and_codes(spark, data_dir)
    return fit_window_regressor(r, codes, target, new_location(spark, f"model_{target}"))


def fit_temperature_regressor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next reading's temperature from the previous ten; hold-out predictions."""
    return _regression_job(spark, data_dir, "temperature")


def fit_humidity_regressor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next reading's relative humidity from the previous ten; hold-out predictions."""
    return _regression_job(spark, data_dir, "relative_humidity")


def fit_window_classifier(readings: DataFrame, codes: DataFrame, path: str) -> DataFrame:
    """Fit the next reading's condition on the ten before it; hold-out predictions.

    Multinomial logistic regression on the scaled window plus the newest
    input row's label; the label vocabulary is the training targets' labels.
    Scaler, vocabulary, model and predictions are saved in ``path``, a new folder.
    """
    return _with_series(readings, codes, lambda rows: classifier_of_series(rows, path))


def classifier_of_series(rows: DataFrame, path: str) -> DataFrame:
    """``fit_window_classifier`` on stored ``series_inputs``.

    The model has a row per label: its intercept and the weights of the inputs.
    """
    spark = rows.sparkSession
    scaler = save_scaler(rows, "label", path)
    labels = _vocabulary(rows.where((F.col("seq") > WINDOW) & (F.col("split") == "train")), "label")
    spark.createDataFrame([(lab,) for lab in labels], "label string").write.parquet(
        f"{path}/vocabulary")
    # Labels as numbers from 1; 0 is a label not seen in training, or none.
    known = F.array(*[F.lit(lab) for lab in labels]).cast("array<string>")
    rows = rows.withColumn("condition", F.coalesce(F.array_position(known, F.col("label")), F.lit(0)))

    def pack(batches):
        newest = 0
        for batch, f in scaled_batches(batches, scaler):
            known = np.append(newest, batch["condition"].to_numpy()).astype(np.int32)
            newest = known[-1]
            use = _chosen(batch, WINDOW + 1, "train") & (known[1:] > 0)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()]) for v in (f, known, use)],
                                             names=["f", "known", "use"])

    def inputs(f, known, use):
        hot = known[:-1][use][:, None] == np.arange(1, len(labels) + 1)
        return np.hstack([windows_of(f)[:-1][use], hot])

    def samples(batches):
        for batch in batches:
            for values in zip(*[batch[c] for c in ("f", "known", "use")]):
                f, known, use = [np.frombuffer(v.as_buffer(), t)
                                 for v, t in zip(values, (float, np.int32, bool))]
                yield inputs(f, known, use), known[1:][use] - 1

    size = WINDOW * len(ROW_FEATURES) + len(labels)
    # The search reads all rows many times, so they are stored as one array per batch.
    packed = _persisted(rows.mapInArrow(pack, "f binary, known binary, use binary"))
    try:
        weights = fit_classes(packed, samples, size, len(labels), penalty=0.1, iterations=25)
    finally:
        packed.unpersist()
    spark.createDataFrame([(lab, float(w[0]), w[1:].tolist()) for lab, w in zip(labels, weights.T)],
                          "label string, intercept double, weights array<double>").write.parquet(
        f"{path}/model")

    def score(batches):
        newest = 0
        for batch, f in scaled_batches(batches, scaler):
            known = np.append(newest, batch["condition"].to_numpy())
            newest = known[-1]
            use = _chosen(batch, WINDOW + 1, "test")
            best = (inputs(f, known, use) @ weights[1:] + weights[0]).argmax(axis=1)
            yield batch.filter(pa.array(use)).append_column("predicted", pa.array(np.array(labels, dtype=object)[best],
                                                            pa.string()))

    test = rows.mapInArrow(score, StructType([*rows.schema, StructField("predicted", StringType())]))
    test.where(F.col("label").isNotNull()).select(
        "id", "station_id", F.col("label").alias("actual"), "predicted").write.parquet(
        f"{path}/test_predictions")
    return spark.read.parquet(f"{path}/test_predictions")


def likeliest_label(model: DataFrame, inputs: DataFrame, x: Column, out: str) -> DataFrame:
    """Add the label that a saved classifier gives to the input array ``x``."""
    classes = model.agg(F.collect_list(F.struct("label", "intercept", "weights")).alias("_classes"))

    def scored(c):
        products = F.zip_with(c["weights"], x, lambda a, b: a * b)
        return F.struct(F.aggregate(products, c["intercept"], lambda a, b: a + b).alias("score"),
                        c["label"].alias("label"))

    best = F.array_max(F.transform("_classes", scored))
    return inputs.crossJoin(F.broadcast(classes)).withColumn(out, best["label"]).drop("_classes")


def fit_condition_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next reading's condition label from the previous ten; hold-out predictions."""
    r, codes = _readings_and_codes(spark, data_dir)
    return fit_window_classifier(r, codes, new_location(spark, "model_condition"))


def batch_predict_job(spark: SparkSession, data_dir: str,
                      model_path: str | None = None) -> DataFrame:
    """Predicted next temperature for every ten-row window, newest included.

    ``model_path`` is a folder saved by ``fit_window_regressor``; without one the
    temperature regressor is fitted first.
    """
    r, codes = _readings_and_codes(spark, data_dir)
    if model_path is None:
        model_path = new_location(spark, "model_temperature")
        fit_window_regressor(r, codes, "temperature", model_path)
    return predict_windows(r, codes, model_path)


# ---- metrics ---------------------------------------------------------------

def prediction_metrics(pairs: DataFrame, key: str = "station_id") -> DataFrame:
    """Per key: temperature pairs and MSE, code pairs and accuracy.

    ``pairs`` holds ``t_pred, t_true, c_pred, c_true``; a pair with a NULL
    side is skipped.
    """
    t_ok = F.col("t_pred").isNotNull() & F.col("t_true").isNotNull()
    c_ok = F.col("c_pred").isNotNull() & F.col("c_true").isNotNull()
    out = pairs.groupBy(key).agg(
        F.count(F.when(t_ok, 1)).alias("pairs"),
        F.avg(F.when(t_ok, (F.col("t_pred") - F.col("t_true")) ** 2)).alias("mse"),
        F.count(F.when(c_ok, 1)).alias("code_pairs"),
        F.avg(F.when(c_ok, (F.col("c_pred") == F.col("c_true")).cast("double"))).alias("accuracy"))
    return out.where((F.col("pairs") > 0) | (F.col("code_pairs") > 0))


def model_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and accuracy per station of the previous-reading predictor."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, "temperature", "weather_code")
    lagged = series_apply(r, W.lag_columns({"t_pred": "temperature", "c_pred": "weather_code"}),
                            lookback=1)
    pairs = lagged.select("station_id", "t_pred", F.col("temperature").alias("t_true"),
                          "c_pred", F.col("weather_code").alias("c_true"))
    return prediction_metrics(pairs)



# ---- reference SQL (DuckDB) -----------------------------------------------

_MODEL_LABELS = ("labels AS (SELECT code, min(label) AS label FROM condition_codes "
                 "WHERE variant = 'model' GROUP BY code)")
_ENCODED = f"""{CLEAN_READINGS}, {_MODEL_LABELS},
d AS (SELECT c.id, c.station_id, c.datetime, l.label AS weather_description
      FROM clean c LEFT JOIN labels l ON c.weather_code = l.code),
vocab AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS idx
          FROM (SELECT DISTINCT weather_description AS label FROM d
                WHERE weather_description IS NOT NULL)),
e AS (SELECT d.*, v.idx AS label_index FROM d LEFT JOIN vocab v
      ON d.weather_description = v.label)"""
ONE_HOT_PERIOD_SQL = f"""
WITH p AS (SELECT id, station_id, datetime, {PERIOD} AS hp FROM readings)
SELECT id, station_id, datetime,
  CASE WHEN hp = 'Evening' THEN 1.0 ELSE 0.0 END AS hour_period_Evening,
  CASE WHEN hp = 'Morning' THEN 1.0 ELSE 0.0 END AS hour_period_Morning,
  CASE WHEN hp = 'Night' THEN 1.0 ELSE 0.0 END AS hour_period_Night
FROM p
"""
LABEL_ENCODE_SQL = f"WITH {_ENCODED} SELECT * FROM e"
LABEL_DECODE_SQL = f"""
WITH {_ENCODED},
k AS (SELECT count(*) AS k FROM vocab),
s AS (SELECT e.id, CAST((e.label_index + 1) % k.k AS INTEGER) AS class_index
      FROM e CROSS JOIN k)
SELECT s.id, s.class_index, v.label FROM s LEFT JOIN vocab v ON s.class_index = v.idx
"""
MINMAX_SCALE_SQL = f"""
WITH {CLEAN_READINGS},
b AS (SELECT """ + ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in SCALED) + """
      FROM clean)
SELECT id, station_id, datetime, """ + ", ".join(
    f"CASE WHEN {c}_hi = {c}_lo THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - {c}_lo) / ({c}_hi - {c}_lo) END AS {c}" for c in SCALED) + """
FROM clean CROSS JOIN b
"""
MODEL_METRICS_SQL = f"""
WITH {CLEAN_READINGS},
p AS (SELECT station_id, temperature AS t, lag(temperature) OVER w AS tp,
        weather_code AS c, lag(weather_code) OVER w AS cp
      FROM clean WINDOW w AS ({SERIES_WINDOW})),
g AS (SELECT station_id,
        count(*) FILTER (WHERE t IS NOT NULL AND tp IS NOT NULL) AS pairs,
        avg((tp - t) * (tp - t)) FILTER (WHERE t IS NOT NULL AND tp IS NOT NULL) AS mse,
        count(*) FILTER (WHERE c IS NOT NULL AND cp IS NOT NULL) AS code_pairs,
        avg(CASE WHEN c = cp THEN 1.0 ELSE 0.0 END)
          FILTER (WHERE c IS NOT NULL AND cp IS NOT NULL) AS accuracy
      FROM p GROUP BY station_id)
SELECT * FROM g WHERE pairs > 0 OR code_pairs > 0
"""
