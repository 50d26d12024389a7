"""Jobs over published forecasts and the daily series they are built from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.functions import format_day_first
from wxframe.operators.aggregates import first_per_key, latest_per_key
from wxframe.operators.lookups import MODEL_VARIANT, condition_icon, describe_weather_code
from wxframe.operators.series import OFFSET, RN, TOTAL, series_apply
from wxframe.operators.windows import TRAIN_SHARE
from wxframe.plans.sqltext import CLEAN_READINGS, SERIES_WINDOW, iso_date
from wxframe.session import apply_defaults, new_location
from wxframe.sources.forecasts import read_forecast_csv, with_parsed_date, write_forecast_csv
from wxframe.sources.tables import clean_measures, read_table, scan_readings

HORIZON = 7
LOOKUP_DATE = dt.date(2024, 7, 1)
FORECAST_KEYS = ["station_id", "run_at", "line_no"]
LINE_COLUMNS = ["station_id", "run_at", "line_no", "date", "desc", "temp", "hum"]


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, data_dir, "published_forecasts")


def latest_run(forecasts: DataFrame) -> DataFrame:
    """Lines of each station's latest run (greatest ``run_at``)."""
    runs = forecasts.groupBy("station_id").agg(F.max("run_at").alias("run_at"))
    return forecasts.join(runs, ["station_id", "run_at"], "left_semi")


def forecast_csv_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published lines with dates parsed; bad dates become NULL, rows stay."""
    return with_parsed_date(_published(spark, data_dir)).select(*LINE_COLUMNS)


def forecast_csv_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's latest forecast as CSV and read the files back."""
    lines = latest_run(_published(spark, data_dir))
    path = new_location(spark, "forecast_csv")
    write_forecast_csv(lines, path)
    return read_forecast_csv(spark, path).select("station_id", "date", "desc", "temp", "hum")


def forecast_for_date(lines: DataFrame, day: dt.date) -> DataFrame:
    """First line (smallest ``line_no``) per station for one date of its latest run."""
    latest = with_parsed_date(latest_run(lines)).where(F.col("date") == F.lit(day))
    return first_per_key(latest.select(*LINE_COLUMNS), "station_id", ["line_no"])


def forecast_for_date_job(spark: SparkSession, data_dir: str,
                          day: dt.date = LOOKUP_DATE) -> DataFrame:
    """Each station's forecast line for a chosen date, if its latest run has one."""
    return forecast_for_date(_published(spark, data_dir), day)


def forecast_tail_job(spark: SparkSession, data_dir: str, k: int = HORIZON) -> DataFrame:
    """The last seven lines of each station's latest run (the chart series)."""
    latest = with_parsed_date(latest_run(_published(spark, data_dir)))
    w = Window.partitionBy("station_id").orderBy(F.desc("line_no"))
    return (latest.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select(*LINE_COLUMNS))


def condition_icon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display icon class of every published condition label."""
    lines = _published(spark, data_dir)
    codes = read_table(spark, data_dir, "condition_codes")
    return condition_icon(lines, codes).select(*FORECAST_KEYS, "desc", "icon")


def forecast_lookup(lines: DataFrame, codes: DataFrame, day: dt.date) -> DataFrame:
    """Forecast card per station for a date: date text, condition, icon, values.

    ``lines`` is a table of published lines or ``read_published`` of the folder
    a forecast was published to.
    """
    card = condition_icon(forecast_for_date(lines, day), codes)
    return card.select("station_id", format_day_first("date").alias("date_text"), "desc", "icon",
                       "temp", "hum")


def forecast_lookup_job(spark: SparkSession, data_dir: str,
                        day: dt.date = LOOKUP_DATE) -> DataFrame:
    """Forecast card of every station for a chosen date, from the published lines."""
    return forecast_lookup(_published(spark, data_dir),
                           read_table(spark, data_dir, "condition_codes"), day)


def forecast_date_check(lines: DataFrame) -> DataFrame:
    """Per forecast run: line count, parseable dates and whether any parsed."""
    parsed = with_parsed_date(lines, out="_d")
    return (parsed.groupBy("station_id", "run_at")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("_d").alias("parsed"))
            .withColumn("ok", F.col("parsed") > 0))


def forecast_date_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag published forecasts whose dates are all unparseable."""
    return forecast_date_check(_published(spark, data_dir))


def verify_forecasts(lines: DataFrame, readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Score every forecast run against each date's last reading.

    Per run: its lines, the lines whose date was observed, the mean squared
    errors of temperature and humidity, and the share of conditions that came
    true. Each score covers the lines where both sides have a value and is NULL
    without any. Lines with an unreadable date count as not observed.
    """
    truth = describe_weather_code(daily_last(readings), codes, MODEL_VARIANT, out="_label").select(
        "station_id", F.col("day").alias("date"), F.col("temperature").alias("_temp"),
        F.col("relative_humidity").alias("_hum"), "_label", F.lit(True).alias("_seen"))
    pairs = clean_measures(with_parsed_date(lines), ["temp", "hum"]).join(
        truth, ["station_id", "date"], "left")
    return pairs.groupBy("station_id", "run_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_seen").alias("observed"),
        F.avg((F.col("temp") - F.col("_temp")) ** 2).alias("temp_mse"),
        F.avg((F.col("hum") - F.col("_hum")) ** 2).alias("hum_mse"),
        F.avg((F.col("desc") == F.col("_label")).cast("double")).alias("desc_hits"))


def verify_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and condition hits of every published run against what was measured."""
    return verify_forecasts(_published(spark, data_dir), scan_readings(spark, data_dir),
                            read_table(spark, data_dir, "condition_codes"))


def format_forecast_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published dates as 'DD-MM-YYYY' display text."""
    lines = with_parsed_date(_published(spark, data_dir))
    return lines.select(*FORECAST_KEYS, format_day_first("date").alias("date_text"))


# ---- daily series and horizons --------------------------------------------

def daily_last(readings: DataFrame) -> DataFrame:
    """The last reading of each station and calendar day (partial aggregate)."""
    r = readings.withColumn("day", F.to_date("datetime"))
    cols = ["station_id", "day", "datetime", "id", "temperature", "relative_humidity",
            "weather_code"]
    return latest_per_key(r.select(*cols), ["station_id", "day"], ["datetime", "id"])


def daily_last_reading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and day: that day's last reading."""
    apply_defaults(spark)
    d = daily_last(scan_readings(spark, data_dir))
    return d.select("station_id", "day", "id", "temperature", "relative_humidity",
                    "weather_code")


def horizon_targets(daily: DataFrame, column: str = "temperature",
                    horizon: int = HORIZON) -> DataFrame:
    """The value ``h`` daily rows later for h in 1..horizon (NULL past the end).

    The daily series has one row per station and day, so one station's
    window is bounded by its number of days.
    """
    w = Window.partitionBy("station_id").orderBy("day")
    leads = daily.select("station_id", "day", *[F.lead(column, h).over(w).alias(f"_t{h}")
                                                 for h in range(1, horizon + 1)])
    pairs = F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"_t{h}").alias("target"))
                      for h in range(1, horizon + 1)])
    return leads.select("station_id", "day", F.inline(pairs))


def horizon_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature one to seven days ahead for every station day."""
    apply_defaults(spark)
    return horizon_targets(daily_last(scan_readings(spark, data_dir)))


def as_of_dates(readings: DataFrame) -> DataFrame:
    """Each station's as-of date: the date of its newest reading."""
    return readings.groupBy("station_id").agg(F.to_date(F.max("datetime")).alias("as_of"))


def horizon_dates(as_of: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The ``horizon`` dates after each station's as-of date."""
    return as_of.select("station_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
                        "as_of").select("station_id", F.col("h").cast("int"),
                                        F.date_add("as_of", F.col("h")).alias("date"))


def horizon_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven forecast dates after each station's as-of date."""
    apply_defaults(spark)
    return horizon_dates(as_of_dates(scan_readings(spark, data_dir)))


def merge_forecasts(desc: DataFrame, temp: DataFrame, hum: DataFrame) -> DataFrame:
    """One forecast row per station and date: condition rows drive, values join."""
    return (desc.select("station_id", "date", "desc")
            .join(temp.select("station_id", "date", "temp"), ["station_id", "date"], "left")
            .join(hum.select("station_id", "date", "hum"), ["station_id", "date"], "left"))


def merge_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecasts of condition, temperature and humidity merged by date.

    The newest condition label and the newest present temperature and
    humidity stand in for model output, so the merge can be checked exactly.
    """
    apply_defaults(spark)
    r = scan_readings(spark, data_dir)
    codes = read_table(spark, data_dir, "condition_codes")
    dates = horizon_dates(as_of_dates(r))
    order = F.struct("datetime", "id")
    newest = r.groupBy("station_id").agg(
        F.max_by("weather_code", order).alias("weather_code"),
        F.max_by("temperature", F.when(F.col("temperature").isNotNull(), order)).alias("temp"),
        F.max_by("relative_humidity",
                 F.when(F.col("relative_humidity").isNotNull(), order)).alias("hum"))
    labelled = describe_weather_code(newest, codes, MODEL_VARIANT, out="desc")
    per_date = dates.join(labelled, "station_id")
    return merge_forecasts(per_date, per_date, per_date)


def first_k_predictions_job(spark: SparkSession, data_dir: str, k: int = HORIZON) -> DataFrame:
    """The first seven test-split readings of each station as one-step predictions."""
    apply_defaults(spark)
    r = scan_readings(spark, data_dir).select("id", "station_id", "datetime", "temperature")

    def compute(frame, _w, _wd):
        rank = F.col(OFFSET) + F.col(RN) - F.floor(F.col(TOTAL) * F.lit(TRAIN_SHARE))
        return frame.withColumn("rank", rank.cast("int"))

    ranked = series_apply(r, compute, offsets=True, totals=True)
    return (ranked.where((F.col("rank") >= 1) & (F.col("rank") <= k))
            .select("station_id", "rank", "id", "datetime",
                    F.col("temperature").alias("predicted")))


# ---- reference SQL (DuckDB) -----------------------------------------------

_PARSED = f"parsed AS (SELECT * REPLACE ({iso_date('date')} AS date) FROM published_forecasts)"
_LATEST = ("latest AS (SELECT * FROM parsed QUALIFY run_at = "
           "max(run_at) OVER (PARTITION BY station_id))")
_FOR_DATE = (f"WITH {_PARSED}, {_LATEST}, pick AS (SELECT * FROM latest "
             "WHERE date = DATE '2024-07-01' QUALIFY row_number() OVER "
             "(PARTITION BY station_id ORDER BY line_no) = 1)")
_ICONS = ("icons AS (SELECT label, min(icon) AS icon FROM condition_codes "
          "WHERE variant = 'model' AND icon IS NOT NULL GROUP BY label)")

FORECAST_CSV_READ_SQL = (f"WITH {_PARSED} SELECT station_id, run_at, line_no, date, \"desc\", "
                         "temp, hum FROM parsed")
FORECAST_FOR_DATE_SQL = (_FOR_DATE + " SELECT station_id, run_at, line_no, date, \"desc\", temp, "
                         "hum FROM pick")
FORECAST_TAIL_SQL = f"""
WITH {_PARSED}, {_LATEST}
SELECT station_id, run_at, line_no, date, "desc", temp, hum FROM latest
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line_no DESC) <= 7
"""
CONDITION_ICON_SQL = f"""
WITH {_ICONS}
SELECT f.station_id, f.run_at, f.line_no, f."desc", i.icon
FROM published_forecasts f LEFT JOIN icons i ON f."desc" = i.label
"""
FORECAST_LOOKUP_SQL = _FOR_DATE + f""", {_ICONS}
SELECT p.station_id, strftime(p.date, '%d-%m-%Y') AS date_text, p."desc", i.icon, p.temp, p.hum
FROM pick p LEFT JOIN icons i ON p."desc" = i.label
"""
FORECAST_DATE_CHECK_SQL = f"""
WITH {_PARSED}
SELECT station_id, run_at, count(*) AS lines, count(date) AS parsed, count(date) > 0 AS ok
FROM parsed GROUP BY station_id, run_at
"""
FORMAT_FORECAST_DATE_SQL = (f"WITH {_PARSED} SELECT station_id, run_at, line_no, "
                            "strftime(date, '%d-%m-%Y') AS date_text FROM parsed")
_DAILY = (f"{CLEAN_READINGS}, daily AS (SELECT station_id, CAST(datetime AS DATE) AS day, id, "
          "temperature, relative_humidity, weather_code FROM clean QUALIFY row_number() OVER "
          "(PARTITION BY station_id, CAST(datetime AS DATE) ORDER BY datetime DESC, id DESC) = 1)")
DAILY_LAST_READING_SQL = f"WITH {_DAILY} SELECT * FROM daily"
HORIZON_TARGETS_SQL = f"""
WITH {_DAILY},
n AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day) AS k FROM daily),
h AS (SELECT CAST(range AS INTEGER) AS h FROM range(1, 8))
SELECT a.station_id, a.day, h.h, b.temperature AS target
FROM n a CROSS JOIN h LEFT JOIN n b ON b.station_id = a.station_id AND b.k = a.k + h.h
"""
VERIFY_FORECASTS_SQL = f"""
WITH {_PARSED}, {_DAILY},
labels AS (SELECT code, min(label) AS label FROM condition_codes WHERE variant = 'model'
           GROUP BY code),
pairs AS (
  SELECT p.station_id, p.run_at, d.id, power(p.temp - d.temperature, 2) AS t,
    power(p.hum - d.relative_humidity, 2) AS h, CAST(p."desc" = l.label AS INTEGER) AS hit
  FROM parsed p LEFT JOIN daily d ON d.station_id = p.station_id AND d.day = p.date
  LEFT JOIN labels l ON l.code = d.weather_code)
SELECT station_id, run_at, count(*) AS lines, count(id) AS observed,
  avg(t) FILTER (NOT isnan(t)) AS temp_mse, avg(h) FILTER (NOT isnan(h)) AS hum_mse,
  avg(hit) AS desc_hits
FROM pairs GROUP BY station_id, run_at
"""
HORIZON_DATES_SQL = """
WITH a AS (SELECT station_id, CAST(max(datetime) AS DATE) AS as_of FROM readings GROUP BY 1),
h AS (SELECT CAST(range AS INTEGER) AS h FROM range(1, 8))
SELECT station_id, h, CAST(as_of + h AS DATE) AS date FROM a CROSS JOIN h
"""
MERGE_FORECASTS_SQL = f"""
WITH {CLEAN_READINGS},
labels AS (SELECT code, min(label) AS label FROM condition_codes WHERE variant = 'model'
           GROUP BY code),
newest AS (SELECT station_id, weather_code, CAST(datetime AS DATE) AS as_of FROM clean
           QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, id DESC) = 1),
t AS (SELECT station_id, temperature AS temp FROM clean WHERE temperature IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, id DESC) = 1),
u AS (SELECT station_id, relative_humidity AS hum FROM clean WHERE relative_humidity IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, id DESC) = 1),
h AS (SELECT CAST(range AS INTEGER) AS h FROM range(1, 8))
SELECT n.station_id, CAST(n.as_of + h.h AS DATE) AS date, l.label AS "desc", t.temp, u.hum
FROM newest n CROSS JOIN h LEFT JOIN labels l ON n.weather_code = l.code
LEFT JOIN t ON t.station_id = n.station_id LEFT JOIN u ON u.station_id = n.station_id
"""
FIRST_K_PREDICTIONS_SQL = f"""
WITH {CLEAN_READINGS},
r AS (SELECT station_id, id, datetime, temperature,
        row_number() OVER ({SERIES_WINDOW})
          - floor(count(*) OVER (PARTITION BY station_id) * CAST(0.7 AS DOUBLE)) AS rank
      FROM clean)
SELECT station_id, CAST(rank AS INTEGER) AS rank, id, datetime, temperature AS predicted
FROM r WHERE rank BETWEEN 1 AND 7
"""
