"""Seven-day forecast: train condition, temperature and humidity models on
each station's daily series and publish the next seven dates.

The daily series keeps the last reading of each station and day (a partial
aggregate). A sample is the newest ten days up to a day and the value ``h``
days (rows) later, for h = 1..7, pooled over all stations. One model per
target covers all horizons: the input vector has one block per horizon, so
each horizon gets its own weights while the fit stays a single distributed
pass (normal equations for the regressions, L-BFGS for the classifier).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, Interaction, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.functions import format_day_first
from wxframe.operators.lookups import MODEL_VARIANT, condition_icon, describe_weather_code
from wxframe.plans.forecasts import HORIZON, daily_last, forecast_date_check
from wxframe.session import apply_defaults, new_location
from wxframe.sources.forecasts import publish_forecast, read_published, with_parsed_date
from wxframe.sources.tables import read_table, scan_readings

DAYS = 10
DAY_FEATURES = ["temperature", "relative_humidity"]
TARGETS = {"temp": "temperature", "hum": "relative_humidity"}


def daily_samples(readings: DataFrame, codes: DataFrame, days: int = DAYS,
                  horizon: int = HORIZON) -> DataFrame:
    """Per station day: the last ``days`` days of features and the next
    ``horizon`` days' temperature, humidity and condition label.

    One row per station and day, so a station's window is bounded by its
    number of days, not its number of readings.
    """
    daily = describe_weather_code(daily_last(readings), codes, MODEL_VARIANT, out="label")
    w = Window.partitionBy("station_id").orderBy("day")
    f = F.array(*[F.col(c) for c in DAY_FEATURES])
    cols = {
        "k": F.row_number().over(w),
        "newest": F.lead("day").over(w).isNull(),
        "x": F.collect_list(f).over(w.rowsBetween(-(days - 1), 0)),
    }
    for h in range(1, horizon + 1):
        cols[f"temp_{h}"] = F.lead("temperature", h).over(w)
        cols[f"hum_{h}"] = F.lead("relative_humidity", h).over(w)
        cols[f"desc_{h}"] = F.lead("label", h).over(w)
    return daily.withColumns(cols).where(F.col("k") >= days)


def _by_horizon(samples: DataFrame, horizon: int) -> DataFrame:
    """One row per sample and horizon with that horizon's targets."""
    pairs = F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"temp_{h}").alias("temp"),
                               F.col(f"hum_{h}").alias("hum"), F.col(f"desc_{h}").alias("desc"))
                      for h in range(1, horizon + 1)])
    return samples.select("inputs", F.inline(pairs))


def _fit_scaler(rows: DataFrame) -> DataFrame:
    n = len(DAY_FEATURES)
    flat = rows.select(F.explode("x").alias("f"))
    return flat.agg(*[F.avg(F.get("f", F.lit(i))).alias(f"m{i}") for i in range(n)],
                    *[F.min(F.get("f", F.lit(i))).alias(f"lo{i}") for i in range(n)],
                    *[F.max(F.get("f", F.lit(i))).alias(f"hi{i}") for i in range(n)])


def _with_inputs(samples: DataFrame, scaler: DataFrame, labels: list[str]) -> DataFrame:
    """Add ``inputs``: the scaled window, the newest day's condition one-hot and a bias.

    They are the same for every horizon, so they are computed once per sample.
    """
    def scaled(day):
        values = []
        for i in range(len(DAY_FEATURES)):
            lo, hi = F.coalesce(f"lo{i}", F.lit(0.0)), F.coalesce(f"hi{i}", F.lit(1.0))
            span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
            values.append(F.coalesce((F.get(day, F.lit(i)) - lo) / span,
                                     (F.col(f"m{i}") - lo) / span, F.lit(0.0)))
        return F.array(*values)

    one_hot = [F.when(F.col("label") == lab, 1.0).otherwise(0.0) for lab in labels]
    inputs = F.concat(F.flatten(F.transform("x", scaled)), F.array(*one_hot, F.lit(1.0)))
    return samples.crossJoin(scaler).withColumn("inputs", inputs).drop("x", *scaler.columns)


def _vector(size: int, horizon: int, blocks: bool = True):
    """Model vector of a sample's ``size`` inputs at horizon ``h``. With ``blocks``
    there is one block of inputs per horizon (the others zero), giving each horizon
    its own weights; without, the horizon is a one-hot suffix, which keeps the
    classifier small."""
    if not blocks:
        hot = F.array(*[F.when(F.col("h") == h, 1.0).otherwise(0.0) for h in range(1, horizon + 1)])
        return array_to_vector(F.concat("inputs", hot))
    zeros = F.array(*[F.lit(0.0)] * size)
    return array_to_vector(F.concat(*[F.when(F.col("h") == h, F.col("inputs")).otherwise(zeros)
                                      for h in range(1, horizon + 1)]))


def _input_vector(size: int) -> Column:
    """A sample's ``size`` inputs as a vector that names its values, as interactions need."""
    numeric = [{"idx": i, "name": str(i)} for i in range(size)]
    return array_to_vector("inputs").alias(
        "vector", metadata={"ml_attr": {"attrs": {"numeric": numeric}, "num_attrs": size}})


def _sparse_blocks(rows: DataFrame, horizon: int) -> DataFrame:
    """Add ``features``, what ``_vector`` gives with blocks, as sparse vectors.

    A fit multiplies all pairs of a row's values, so leaving out the zeros saves most
    of its work.
    """
    level = {"ml_attr": {"type": "nominal", "vals": [str(h) for h in range(1, horizon + 1)]}}
    at = (F.col("h") - 1).cast("double").alias("_at", metadata=level)
    blocks = Interaction(inputCols=["_at", "vector"], outputCol="features")
    return blocks.transform(rows.select("*", at)).drop("_at")


def forecast(readings: DataFrame, codes: DataFrame, horizon: int = HORIZON,
             model_path: str | None = None) -> DataFrame:
    """Seven dates per station with at least ten days: date, desc, temp, hum.

    Dates follow each station's as-of date (the date of its newest reading).
    """
    spark = readings.sparkSession
    samples = daily_samples(readings, codes, DAYS, horizon).persist(StorageLevel.MEMORY_AND_DISK)
    inputs = None
    try:
        scaler = F.broadcast(_fit_scaler(samples.where(F.col(f"temp_{horizon}").isNotNull()
                                                       | F.col("temp_1").isNotNull())))
        # The condition vocabulary is bounded by the code dictionary.
        ahead = F.explode(F.array(*[F.col(f"desc_{h}") for h in range(1, horizon + 1)]))
        labels = sorted(r.desc for r in samples.select(ahead.alias("desc")).distinct()
                        .where(F.col("desc").isNotNull()).collect())
        size = DAYS * len(DAY_FEATURES) + len(labels) + 1
        inputs = (_with_inputs(samples, scaler, labels).select("*", _input_vector(size))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        train = _by_horizon(inputs, horizon)
        models = {}
        for out, _ in TARGETS.items():
            lr = LinearRegression(featuresCol="features", labelCol=out, solver="normal",
                                  regParam=1e-3)
            ahead = F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"{out}_{h}").alias(out))
                              for h in range(1, horizon + 1)])
            known = inputs.select("vector", F.inline(ahead)).where(F.col(out).isNotNull())
            models[out] = lr.fit(_sparse_blocks(known, horizon).select("features", out))
        indexer = StringIndexer(inputCol="desc", outputCol="desc_index",
                                stringOrderType="alphabetAsc")
        clf = LogisticRegression(featuresCol="compact", labelCol="desc_index",
                                 family="multinomial", maxIter=20, regParam=1e-2)
        models["desc"] = Pipeline(stages=[indexer, clf]).fit(
            train.where(F.col("desc").isNotNull())
            .select(_vector(size, horizon, blocks=False).alias("compact"), "desc"))
        if model_path:
            for name, m in models.items():
                m.write().overwrite().save(f"{model_path}/{name}")

        # Rows without a station get no forecast.
        scored = (inputs.where(F.col("newest") & F.col("station_id").isNotNull())
                  .select("station_id", "day", "inputs",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
                  .withColumns({"features": _vector(size, horizon),
                                "compact": _vector(size, horizon, blocks=False)}))
        for out in TARGETS:
            scored = models[out].transform(scored).withColumnRenamed("prediction", out)
        decoder = IndexToString(inputCol="prediction", outputCol="desc",
                                labels=models["desc"].stages[0].labels)
        out = decoder.transform(models["desc"].stages[1].transform(scored)).select(
            "station_id", F.date_add("day", F.col("h")).alias("date"), "desc", "temp", "hum",
            (F.col("h") - 1).alias("line_no"))
        path = new_location(spark, "forecast")
        out.write.parquet(path)
    finally:
        samples.unpersist()
        if inputs is not None:
            inputs.unpersist()
    return spark.read.parquet(path)


def publish(forecast_rows: DataFrame, path: str) -> None:
    """Check a forecast and put it in place of the one published to ``path``.

    A forecast whose dates are all missing is rejected before writing.
    """
    as_text = forecast_rows.withColumn("date", F.date_format("date", "yyyy-MM-dd")).withColumn(
        "run_at", F.lit(None).cast("timestamp_ntz"))
    bad = forecast_date_check(as_text).where(~F.col("ok")).limit(1).count()
    if bad:
        raise ValueError("forecast rejected: every date is missing")
    publish_forecast(as_text, path)


def forecast_publish_job(spark: SparkSession, data_dir: str,
                         publish_to: str | None = None) -> DataFrame:
    """Train the three models, forecast seven days per station, publish CSV.

    ``publish_to`` is the folder that viewers read with ``read_published``; by
    default each run publishes to a folder of its own.
    """
    apply_defaults(spark)
    readings = scan_readings(spark, data_dir)
    codes = read_table(spark, data_dir, "condition_codes")
    base = new_location(spark, "forecast_publish")
    rows = forecast(readings, codes, model_path=f"{base}/models")
    publish(rows, publish_to or f"{base}/csv")
    return rows.select("station_id", "date", "desc", "temp", "hum")


def forecast_cards(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """One display card per published line: date, its text, condition, icon and values."""
    return condition_icon(with_parsed_date(lines), codes).select(
        "station_id", "date", format_day_first("date").alias("date_text"), "desc", "icon",
        "temp", "hum")


def forecast_cards_job(spark: SparkSession, data_dir: str,
                       publish_to: str | None = None) -> DataFrame:
    """Publish a fresh forecast and show what a viewer of that folder now sees."""
    folder = publish_to or new_location(spark, "forecast_published")
    forecast_publish_job(spark, data_dir, folder)
    return forecast_cards(read_published(spark, folder),
                          read_table(spark, data_dir, "condition_codes"))


def forecast_backtest(readings: DataFrame, codes: DataFrame, hold_days: int = HORIZON,
                      horizon: int = HORIZON) -> DataFrame:
    """Forecast with each station's newest ``hold_days`` held back and score it.

    Per station: dates compared, temperature and humidity mean squared error,
    share of condition labels hit, and the error of the training mean beside
    them. The truth of a date is its last reading.
    """
    as_of = readings.groupBy("station_id").agg(F.to_date(F.max("datetime")).alias("_as_of"))
    held = (readings.join(as_of, "station_id")
            .where(F.to_date("datetime") <= F.date_sub("_as_of", hold_days)).drop("_as_of"))
    predicted = forecast(held, codes, horizon)
    truth = describe_weather_code(daily_last(readings), codes, MODEL_VARIANT, out="label").select(
        "station_id", F.col("day").alias("date"), F.col("temperature").alias("t_true"),
        F.col("relative_humidity").alias("h_true"), F.col("label").alias("d_true"))
    base = daily_last(held).agg(F.avg("temperature").alias("t_mean"),
                                F.avg("relative_humidity").alias("h_mean"))
    pairs = predicted.join(truth, ["station_id", "date"]).crossJoin(F.broadcast(base))
    return pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg((F.col("temp") - F.col("t_true")) ** 2).alias("temp_mse"),
        F.avg((F.col("hum") - F.col("h_true")) ** 2).alias("hum_mse"),
        F.avg(F.when(F.col("d_true").isNotNull(),
                     (F.col("desc") == F.col("d_true")).cast("double"))).alias("desc_accuracy"),
        F.avg((F.col("t_mean") - F.col("t_true")) ** 2).alias("mean_temp_mse"),
        F.avg((F.col("h_mean") - F.col("h_true")) ** 2).alias("mean_hum_mse"))


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day forecast quality per station with the newest week held back."""
    apply_defaults(spark)
    return forecast_backtest(scan_readings(spark, data_dir),
                             read_table(spark, data_dir, "condition_codes"))
