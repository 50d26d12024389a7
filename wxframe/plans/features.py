"""Derived-feature jobs over the observation table.

The 23 derived columns are computed in one pass: row-level expressions plus
one bucketed series window (``operators.series``) for lags, three-row means
and percent changes, so adding features never adds shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.functions import (
    calendar_parts, cyclical_time, daily_avg_temp, daylight_duration, hour_period,
    max_min_temp_diff, precipitation_situation, temp_apparent_diff, wind_components,
)
from wxframe.operators import windows as W
from wxframe.operators.aggregates import (
    attach_period_stat, latest_per_key, mean_impute_wind, period_stats, period_summary,
)
from wxframe.operators.lookups import STORE_VARIANT, describe_weather_code
from wxframe.operators.series import DEFAULT_SERIES, SeriesSpec, prev_value, series_apply
from wxframe.session import apply_defaults, new_location
from wxframe.plans.sqltext import CLEAN_READINGS, PERIOD, SERIES_WINDOW
from wxframe.sources.tables import (
    FEATURE_FIELDS, MEASURES, read_table, scan_enriched, scan_readings, write_snapshot,
)

KEYS = ["id", "station_id", "datetime"]

# The 23 derived columns in stored order.
DERIVED_COLUMNS = [f.name for f in FEATURE_FIELDS]


def row_features(df: DataFrame) -> DataFrame:
    """Derived columns that need only the row itself."""
    s, c = wind_components("wind_direction")
    return df.withColumns({
        "hour_period": hour_period("datetime"),
        "precipitation_situation": precipitation_situation("precipitation"),
        "max_min_temp_diff": max_min_temp_diff(),
        "temp_apparent_diff": temp_apparent_diff(),
        "daily_avg_temp": daily_avg_temp(),
        "daylight_duration": daylight_duration(),
        "wind_direction_sin": s,
        "wind_direction_cos": c,
    })


def window_features(df: DataFrame, spec: SeriesSpec = DEFAULT_SERIES) -> DataFrame:
    """Lags, strict three-row means and percent changes in one series pass."""
    compute = W.combine(
        W.lag_columns({W.lag_name(c): c for c in W.LAG_MEASURES}),
        W.rolling_columns({W.rolling_name(c): c for c in W.ROLLING_MEASURES}, strict=True),
        W.change_columns({W.change_name(c): c for c in W.CHANGE_MEASURES}),
    )
    out = series_apply(df, compute, spec=spec, lookback=2, carry_forward=W.CHANGE_MEASURES)
    return out.drop(*[prev_value(c) for c in W.CHANGE_MEASURES])


def derived_features(readings: DataFrame, codes: DataFrame, variant: str = STORE_VARIANT,
                     spec: SeriesSpec = DEFAULT_SERIES) -> DataFrame:
    """All 23 derived columns added to the readings.

    Those that need only the row come last, so that they are never shuffled.
    """
    labelled = describe_weather_code(window_features(readings, spec), codes, variant)
    return row_features(labelled).select(*readings.columns, *DERIVED_COLUMNS)


def _readings_and_codes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    apply_defaults(spark)
    return scan_readings(spark, data_dir), read_table(spark, data_dir, "condition_codes")


# ---- row-level feature jobs ------------------------------------------------

def _row_job(spark: SparkSession, data_dir: str, columns: dict) -> DataFrame:
    apply_defaults(spark)
    r = scan_readings(spark, data_dir)
    return r.select(*KEYS, *[col.alias(name) for name, col in columns.items()])


def hour_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part of day of every reading."""
    return _row_job(spark, data_dir, {"hour_period": hour_period("datetime")})


def precipitation_situation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wet (1) or dry (0) flag of every reading."""
    return _row_job(spark, data_dir,
                    {"precipitation_situation": precipitation_situation("precipitation")})


def max_min_temp_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread between maximum and minimum temperature of every reading."""
    return _row_job(spark, data_dir, {"max_min_temp_diff": max_min_temp_diff()})


def temp_apparent_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured minus felt temperature of every reading."""
    return _row_job(spark, data_dir, {"temp_apparent_diff": temp_apparent_diff()})


def daily_avg_temp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of a row's maximum, minimum and current temperature."""
    return _row_job(spark, data_dir, {"daily_avg_temp": daily_avg_temp()})


def daylight_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between sunrise and sunset of every reading."""
    return _row_job(spark, data_dir, {"daylight_duration": daylight_duration()})


def wind_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind direction as sine and cosine."""
    s, c = wind_components("wind_direction")
    return _row_job(spark, data_dir, {"wind_direction_sin": s, "wind_direction_cos": c})


def calendar_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday and hour of every reading's local time."""
    return _row_job(spark, data_dir, calendar_parts("datetime"))


def cyclical_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and month as points on the unit circle."""
    return _row_job(spark, data_dir, cyclical_time("datetime"))


def describe_weather_code_job(spark: SparkSession, data_dir: str,
                              variant: str = STORE_VARIANT) -> DataFrame:
    """Text label of every reading's weather code under a dictionary variant."""
    r, codes = _readings_and_codes(spark, data_dir)
    return describe_weather_code(r.select(*KEYS, "weather_code"), codes, variant).select(
        *KEYS, "weather_code", "weather_description")


# ---- window feature jobs ---------------------------------------------------

def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous row's value of six measures, per station series."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, *W.LAG_MEASURES)
    return W.lag_features(r).select(*KEYS, *[W.lag_name(c) for c in W.LAG_MEASURES])


def _rolling_job(spark: SparkSession, data_dir: str, strict: bool) -> DataFrame:
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, *W.ROLLING_MEASURES)
    return W.rolling_mean(r, strict=strict).select(
        *KEYS, *[W.rolling_name(c) for c in W.ROLLING_MEASURES])


def rolling_mean_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row mean of five measures, NULL unless all three rows have a value."""
    return _rolling_job(spark, data_dir, strict=True)


def rolling_mean_partial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row mean of five measures over whichever rows have a value."""
    return _rolling_job(spark, data_dir, strict=False)


def pct_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional change of temperature, humidity and pressure from the previous row."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, *W.CHANGE_MEASURES)
    return W.pct_change(r).select(*KEYS, *[W.change_name(c) for c in W.CHANGE_MEASURES])


def backward_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing measure filled from the station's next present value."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, *MEASURES)
    return W.backward_fill(r, MEASURES).select(*KEYS, *MEASURES)


def fill_missing_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a stored three-row mean where present, else a lenient one.

    The stored value stands for a feature written by an earlier run: the
    strict mean on rows already marked processed.
    """
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, "temperature", "is_processed")

    def compute(frame, w, _wd):
        w3 = w.rowsBetween(-2, 0)
        strict = F.when(F.count("temperature").over(w3) == 3, F.avg("temperature").over(w3))
        stored = F.when(F.col("is_processed"), strict)
        return frame.withColumn("temperature_rolling_mean_3",
                                F.coalesce(stored, F.avg("temperature").over(w3)))

    return series_apply(r, compute, lookback=2).select(*KEYS, "temperature_rolling_mean_3")


def mean_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind sine/cosine, filling missing ones with the station mean."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, "wind_direction")
    return mean_impute_wind(r).select(*KEYS, "wind_direction_sin", "wind_direction_cos")


# ---- per-period statistics -------------------------------------------------

def period_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest humidity, lowest temperature and midpoint per station and part of day."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select("station_id", "datetime", "temperature",
                                              "relative_humidity")
    return period_stats(r)


def attach_period_stat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its station's part-of-day humidity/temperature midpoint."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, "temperature", "relative_humidity")
    stats = period_stats(r)
    return attach_period_stat(r.withColumn("hour_period", hour_period("datetime")), stats).select(
        *KEYS, "hour_period", "mean_humidity_temp")


def period_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and part of day: readings, wet readings, midpoint, warmest 3-row mean."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select(*KEYS, "temperature", "relative_humidity",
                                              "precipitation")
    feats = W.rolling_mean(r, ["temperature"], strict=True).withColumns({
        "hour_period": hour_period("datetime"),
        "precipitation_situation": precipitation_situation("precipitation")})
    return period_summary(feats)


# ---- write-back jobs -------------------------------------------------------

def enrich_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the 23 derived columns of every row and write a new snapshot."""
    r, codes = _readings_and_codes(spark, data_dir)
    table = derived_features(r, codes)
    path = new_location(spark, "readings_enriched")
    write_snapshot(table, path)
    return (spark.read.parquet(path)
            .select(*KEYS, *DERIVED_COLUMNS, "is_processed"))


def with_stored_features(readings: DataFrame) -> DataFrame:
    """Add the feature columns that a table lacks, as NULLs of their type."""
    return readings.withColumns({f.name: F.lit(None).cast(f.dataType) for f in FEATURE_FIELDS
                                 if f.name not in readings.columns})


def processed_snapshot(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """The table after enriching unprocessed rows, with a ``part`` column.

    Targets (flag false; NULL and true are not targets) get their features,
    computed over full history, and the flag set (``part='updated'``); all
    other rows keep their stored values, features included (``part='unchanged'``).
    """
    stored = with_stored_features(readings).withColumnsRenamed(
        {c: f"_stored_{c}" for c in DERIVED_COLUMNS})
    target = F.coalesce(F.col("is_processed") == F.lit(False), F.lit(False))
    return derived_features(stored, codes).withColumns({
        **{c: F.when(target, F.col(c)).otherwise(F.col(f"_stored_{c}")) for c in DERIVED_COLUMNS},
        "is_processed": F.when(target, F.lit(True)).otherwise(F.col("is_processed")),
        "part": F.when(target, "updated").otherwise("unchanged"),
    }).drop(*[f"_stored_{c}" for c in DERIVED_COLUMNS])


def enrich_unprocessed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features for rows not yet processed, computed over full history, then flagged.

    The new snapshot is one table partitioned by ``part``: ``updated`` holds
    the targets with their features and the flag set, ``unchanged`` every
    other row as stored. A second run over the snapshot finds no targets.
    """
    _, codes = _readings_and_codes(spark, data_dir)
    path = new_location(spark, "readings_processed")
    write_snapshot(processed_snapshot(scan_enriched(spark, data_dir), codes), path,
                   partition_by=["part"])
    return (spark.read.parquet(path).where(F.col("part") == "updated")
            .select(*KEYS, *DERIVED_COLUMNS, "is_processed"))


REPAIRED_COLUMNS = ["hour_period", "weather_description", "temp_apparent_diff",
                    "temperature_lag_1", "temperature_rolling_mean_3", "temperature_pct_change",
                    "wind_direction_sin", "wind_direction_cos"]


def latest_repairs(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Features of each station's newest row, recomputed from history.

    Rolling means are lenient here (any present value counts); wind
    components of a row without direction take the station's mean.
    """
    cols = readings.select(*KEYS, "weather_code", "temperature", "apparent_temperature",
                    "wind_direction")
    compute = W.combine(
        W.lag_columns({"temperature_lag_1": "temperature"}),
        W.rolling_columns({"temperature_rolling_mean_3": "temperature"}, strict=False),
        W.change_columns({"temperature_pct_change": "temperature"}),
    )
    feats = series_apply(cols, compute, lookback=2, carry_forward=["temperature"])
    newest = latest_per_key(feats.drop(prev_value("temperature")), "station_id",
                            ["datetime", "id"])
    s, c = wind_components("wind_direction")
    wind_means = (cols.groupBy("station_id")
                  .agg(F.avg(s).alias("_ms"), F.avg(c).alias("_mc")))
    out = (newest.join(wind_means, "station_id", "left")
           .withColumns({"wind_direction_sin": F.coalesce(s, "_ms"),
                         "wind_direction_cos": F.coalesce(c, "_mc"),
                         "hour_period": hour_period("datetime"),
                         "temp_apparent_diff": temp_apparent_diff()}))
    return describe_weather_code(out, codes, STORE_VARIANT).select(*KEYS, *REPAIRED_COLUMNS)


def repaired_snapshot(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """The table with each station's newest row repaired, with a ``part`` column.

    ``part`` is 'repaired' for those rows and 'unchanged' for all others, which
    keep their stored values.
    """
    repairs = latest_repairs(readings, codes).select("id", *[
        F.col(c).alias(f"_new_{c}") for c in REPAIRED_COLUMNS], F.lit(True).alias("_repaired"))
    table = with_stored_features(readings).join(repairs, "id", "left")
    repaired = F.col("_repaired").isNotNull()
    return table.withColumns({
        **{c: F.when(repaired, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in REPAIRED_COLUMNS},
        "part": F.when(repaired, "repaired").otherwise("unchanged"),
    }).drop("_repaired", *[f"_new_{c}" for c in REPAIRED_COLUMNS])


def repair_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each station's newest row in a new snapshot and return these rows."""
    _, codes = _readings_and_codes(spark, data_dir)
    path = new_location(spark, "readings_repaired")
    write_snapshot(repaired_snapshot(scan_enriched(spark, data_dir), codes), path,
                   partition_by=["part"])
    return (spark.read.parquet(path).where(F.col("part") == "repaired")
            .select(*KEYS, *REPAIRED_COLUMNS))


# ---- reference SQL (DuckDB) -----------------------------------------------

def _row_sql(expr: str) -> str:
    return f"WITH {CLEAN_READINGS} SELECT id, station_id, datetime, {expr} FROM clean"


HOUR_PERIOD_SQL = _row_sql(f"{PERIOD} AS hour_period")
PRECIPITATION_SITUATION_SQL = _row_sql(
    "CAST(CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS INTEGER) AS precipitation_situation")
MAX_MIN_TEMP_DIFF_SQL = _row_sql("max_temperature - min_temperature AS max_min_temp_diff")
TEMP_APPARENT_DIFF_SQL = _row_sql("temperature - apparent_temperature AS temp_apparent_diff")
DAILY_AVG_TEMP_SQL = _row_sql(
    "(max_temperature + min_temperature + temperature) / 3 AS daily_avg_temp")
DAYLIGHT_DURATION_SQL = _row_sql(
    "(epoch_us(sunset) - epoch_us(sunrise)) / 3600000000.0 AS daylight_duration")
WIND_COMPONENTS_SQL = _row_sql(
    "sin(radians(wind_direction)) AS wind_direction_sin, "
    "cos(radians(wind_direction)) AS wind_direction_cos")
CALENDAR_PARTS_SQL = _row_sql(
    "CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month, "
    "CAST(day(datetime) AS INTEGER) AS day, CAST(isodow(datetime) - 1 AS INTEGER) AS weekday, "
    "CAST(hour(datetime) AS INTEGER) AS hour")
CYCLICAL_TIME_SQL = _row_sql(
    "sin(2 * pi() * hour(datetime) / 24) AS hour_sin, cos(2 * pi() * hour(datetime) / 24) "
    "AS hour_cos, sin(2 * pi() * month(datetime) / 12) AS month_sin, "
    "cos(2 * pi() * month(datetime) / 12) AS month_cos")
DESCRIBE_WEATHER_CODE_SQL = f"""
WITH {CLEAN_READINGS},
labels AS (SELECT code, min(label) AS label FROM condition_codes WHERE variant = 'store'
           GROUP BY code)
SELECT c.id, c.station_id, c.datetime, c.weather_code, l.label AS weather_description
FROM clean c LEFT JOIN labels l ON c.weather_code = l.code
"""
LAG_FEATURES_SQL = f"""
WITH {CLEAN_READINGS}
SELECT id, station_id, datetime,
  lag(temperature) OVER w AS temperature_lag_1, lag(relative_humidity) OVER w AS humidity_lag_1,
  lag(apparent_temperature) OVER w AS apparent_lag_1,
  lag(precipitation) OVER w AS precipitation_lag_1, lag(pressure) OVER w AS pressure_lag_1,
  lag(wind_speed) OVER w AS wind_speed_lag_1
FROM clean WINDOW w AS ({SERIES_WINDOW})
"""


def _rolling_sql(strict: bool) -> str:
    def one(c: str, out: str) -> str:
        mean = f"avg({c}) OVER w3"
        if strict:
            mean = f"CASE WHEN count({c}) OVER w3 = 3 THEN {mean} END"
        return f"{mean} AS {out}_rolling_mean_3"
    cols = ", ".join(one(c, p) for c, p in [
        ("temperature", "temperature"), ("relative_humidity", "humidity"),
        ("apparent_temperature", "apparent"), ("pressure", "pressure"),
        ("wind_speed", "wind_speed")])
    return (f"WITH {CLEAN_READINGS} SELECT id, station_id, datetime, {cols} FROM clean "
            f"WINDOW w3 AS ({SERIES_WINDOW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)")


ROLLING_MEAN_STRICT_SQL = _rolling_sql(True)
ROLLING_MEAN_PARTIAL_SQL = _rolling_sql(False)
PCT_CHANGE_SQL = f"""
WITH {CLEAN_READINGS},
f AS (
  SELECT id, station_id, datetime,
    last_value(temperature IGNORE NULLS) OVER run AS ft,
    last_value(relative_humidity IGNORE NULLS) OVER run AS fh,
    last_value(pressure IGNORE NULLS) OVER run AS fp
  FROM clean
  WINDOW run AS ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, station_id, datetime,
  ft / nullif(lag(ft) OVER w, 0) - 1 AS temperature_pct_change,
  fh / nullif(lag(fh) OVER w, 0) - 1 AS humidity_pct_change,
  fp / nullif(lag(fp) OVER w, 0) - 1 AS pressure_pct_change
FROM f WINDOW w AS ({SERIES_WINDOW})
"""
BACKWARD_FILL_SQL = (
    f"WITH {CLEAN_READINGS} SELECT id, station_id, datetime, "
    + ", ".join(f"first_value({c} IGNORE NULLS) OVER ahead AS {c}" for c in MEASURES)
    + f" FROM clean WINDOW ahead AS ({SERIES_WINDOW} "
      "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
FILL_MISSING_FEATURES_SQL = f"""
WITH {CLEAN_READINGS}
SELECT id, station_id, datetime,
  coalesce(CASE WHEN is_processed AND count(temperature) OVER w3 = 3
                THEN avg(temperature) OVER w3 END,
           avg(temperature) OVER w3) AS temperature_rolling_mean_3
FROM clean WINDOW w3 AS ({SERIES_WINDOW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
MEAN_IMPUTE_SQL = f"""
WITH {CLEAN_READINGS},
s AS (SELECT id, station_id, datetime, sin(radians(wind_direction)) AS ws,
             cos(radians(wind_direction)) AS wc FROM clean)
SELECT id, station_id, datetime,
  coalesce(ws, avg(ws) OVER (PARTITION BY station_id)) AS wind_direction_sin,
  coalesce(wc, avg(wc) OVER (PARTITION BY station_id)) AS wind_direction_cos
FROM s
"""
PERIOD_STATS_SQL = f"""
WITH {CLEAN_READINGS}
SELECT station_id, {PERIOD} AS hour_period, max(relative_humidity) AS max_humidity,
  min(temperature) AS min_temperature,
  (max(relative_humidity) + min(temperature)) / 2 AS mean_humidity_temp
FROM clean GROUP BY ALL
"""
ATTACH_PERIOD_STAT_SQL = f"""
WITH {CLEAN_READINGS},
p AS (SELECT *, {PERIOD} AS hour_period FROM clean)
SELECT id, station_id, datetime, hour_period,
  (max(relative_humidity) OVER g + min(temperature) OVER g) / 2 AS mean_humidity_temp
FROM p WINDOW g AS (PARTITION BY station_id, hour_period)
"""
PERIOD_SUMMARY_SQL = f"""
WITH {CLEAN_READINGS},
f AS (
  SELECT station_id, temperature, relative_humidity, {PERIOD} AS hour_period,
    CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS wet,
    CASE WHEN count(temperature) OVER w = 3 THEN avg(temperature) OVER w END AS mean_3
  FROM clean
  WINDOW w AS ({SERIES_WINDOW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT station_id, hour_period, count(*) AS readings, CAST(sum(wet) AS BIGINT) AS wet_readings,
  (max(relative_humidity) + min(temperature)) / 2 AS mean_humidity_temp,
  max(mean_3) AS warmest_mean_3
FROM f GROUP BY station_id, hour_period
"""
_ENRICH_BODY = f"""
WITH {CLEAN_READINGS},
labels AS (SELECT code, min(label) AS label FROM condition_codes WHERE variant = 'store'
           GROUP BY code),
f AS (
  SELECT c.*, l.label AS weather_description,
    last_value(temperature IGNORE NULLS) OVER run AS ft,
    last_value(relative_humidity IGNORE NULLS) OVER run AS fh,
    last_value(pressure IGNORE NULLS) OVER run AS fp
  FROM clean c LEFT JOIN labels l ON c.weather_code = l.code
  WINDOW run AS ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
e AS (
  SELECT id, station_id, datetime, weather_description, {PERIOD} AS hour_period,
    CAST(CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS INTEGER) AS precipitation_situation,
    max_temperature - min_temperature AS max_min_temp_diff,
    temperature - apparent_temperature AS temp_apparent_diff,
    (max_temperature + min_temperature + temperature) / 3 AS daily_avg_temp,
    (epoch_us(sunset) - epoch_us(sunrise)) / 3600000000.0 AS daylight_duration,
    CASE WHEN count(temperature) OVER w3 = 3 THEN avg(temperature) OVER w3 END
      AS temperature_rolling_mean_3,
    ft / nullif(lag(ft) OVER w, 0) - 1 AS temperature_pct_change,
    lag(temperature) OVER w AS temperature_lag_1,
    CASE WHEN count(relative_humidity) OVER w3 = 3 THEN avg(relative_humidity) OVER w3 END
      AS humidity_rolling_mean_3,
    fh / nullif(lag(fh) OVER w, 0) - 1 AS humidity_pct_change,
    lag(relative_humidity) OVER w AS humidity_lag_1,
    CASE WHEN count(apparent_temperature) OVER w3 = 3 THEN avg(apparent_temperature) OVER w3 END
      AS apparent_rolling_mean_3,
    lag(apparent_temperature) OVER w AS apparent_lag_1,
    lag(precipitation) OVER w AS precipitation_lag_1,
    CASE WHEN count(pressure) OVER w3 = 3 THEN avg(pressure) OVER w3 END
      AS pressure_rolling_mean_3,
    fp / nullif(lag(fp) OVER w, 0) - 1 AS pressure_pct_change,
    lag(pressure) OVER w AS pressure_lag_1,
    CASE WHEN count(wind_speed) OVER w3 = 3 THEN avg(wind_speed) OVER w3 END
      AS wind_speed_rolling_mean_3,
    lag(wind_speed) OVER w AS wind_speed_lag_1,
    sin(radians(wind_direction)) AS wind_direction_sin,
    cos(radians(wind_direction)) AS wind_direction_cos,
    is_processed
  FROM f
  WINDOW w AS ({SERIES_WINDOW}),
         w3 AS ({SERIES_WINDOW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
"""
ENRICH_ALL_SQL = _ENRICH_BODY + "SELECT * FROM e"
ENRICH_UNPROCESSED_SQL = (_ENRICH_BODY + "SELECT * REPLACE (true AS is_processed) FROM e "
                          "WHERE is_processed = false")
REPAIR_LATEST_SQL = f"""
WITH {CLEAN_READINGS},
labels AS (SELECT code, min(label) AS label FROM condition_codes WHERE variant = 'store'
           GROUP BY code),
f AS (
  SELECT c.*, last_value(temperature IGNORE NULLS) OVER run AS ft,
    sin(radians(wind_direction)) AS ws, cos(radians(wind_direction)) AS wc
  FROM clean c
  WINDOW run AS ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
e AS (
  SELECT id, station_id, datetime, weather_code, {PERIOD} AS hour_period,
    temperature - apparent_temperature AS temp_apparent_diff,
    lag(temperature) OVER w AS temperature_lag_1,
    avg(temperature) OVER w3 AS temperature_rolling_mean_3,
    ft / nullif(lag(ft) OVER w, 0) - 1 AS temperature_pct_change,
    coalesce(ws, avg(ws) OVER (PARTITION BY station_id)) AS wind_direction_sin,
    coalesce(wc, avg(wc) OVER (PARTITION BY station_id)) AS wind_direction_cos,
    row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, id DESC) AS newest
  FROM f
  WINDOW w AS ({SERIES_WINDOW}),
         w3 AS ({SERIES_WINDOW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT e.id, e.station_id, e.datetime, e.hour_period, l.label AS weather_description,
  e.temp_apparent_diff, e.temperature_lag_1, e.temperature_rolling_mean_3,
  e.temperature_pct_change, e.wind_direction_sin, e.wind_direction_cos
FROM e LEFT JOIN labels l ON e.weather_code = l.code WHERE e.newest = 1
"""
