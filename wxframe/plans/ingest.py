"""Ingest jobs: archive and current-conditions payloads into observation rows.

Loads are repeatable: row ids derive from the natural key, new rows are the
keys absent from the table, and rejected records go to a quarantine table
with a reason while good records continue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxframe.functions import epoch_to_local
from wxframe.operators.aggregates import count_at, latest_per_key
from wxframe.operators.store import NATURAL_KEY, append_rows, conform, insert_if_absent, number_in_load_order
from wxframe.session import apply_defaults, new_location
from wxframe.sources import payloads as P
from wxframe.sources.requests import archive_requests, current_requests
from wxframe.sources.tables import read_table, scan_readings


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    apply_defaults(spark)
    return [read_table(spark, data_dir, n) for n in names]


def local_times(df: DataFrame, stations: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Convert UTC instants (``utc column -> output``) to the station's wall time."""
    tz = stations.select("station_id", F.col("timezone").alias("_tz"))
    out = df.join(tz, "station_id", "left")
    return out.withColumns({
        name: epoch_to_local(F.unix_timestamp(F.col(src)), "_tz")
        for src, name in columns.items()}).drop("_tz")


# ---- parsing jobs ----------------------------------------------------------

def parse_archive_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows of every valid archive array position."""
    (responses,) = _tables(spark, data_dir, "archive_responses")
    return P.parse_archive_hourly(responses)


def parse_archive_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of every valid archive array position."""
    (responses,) = _tables(spark, data_dir, "archive_responses")
    return P.parse_archive_daily(responses)


def parse_iso_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive hourly time string with its parsed wall time."""
    (responses,) = _tables(spark, data_dir, "archive_responses")
    return P.archive_time_elements(responses)


def normalize_sun_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive sunrise and sunset per daily position as wall time."""
    (responses,) = _tables(spark, data_dir, "archive_responses")
    return P.archive_sun_times(responses)


def parse_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider A current conditions flattened to one row per poll."""
    (polls,) = _tables(spark, data_dir, "primary_polls")
    return P.parse_current(polls).drop("polled_at")


def json_field_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider B rain and snow per poll, with their defaults."""
    (polls_b,) = _tables(spark, data_dir, "precip_polls")
    return P.precip_fields(polls_b).select("poll_id", "station_id", "rain", "snow")


def merge_providers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider A polls paired with provider B's rain and snow."""
    polls, polls_b = _tables(spark, data_dir, "primary_polls", "precip_polls")
    merged = P.merge_providers(P.parse_current(polls), P.precip_fields(polls_b))
    return merged.select("poll_id", "station_id", "obs_utc", "temperature", "rain", "snow",
                         "has_b")


def epoch_to_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider A times as wall time in each station's zone."""
    polls, stations = _tables(spark, data_dir, "primary_polls", "stations")
    current = P.parse_current(polls)
    return local_times(current, stations, {"obs_utc": "datetime", "sunrise_utc": "sunrise",
                                           "sunset_utc": "sunset"}).select(
        "poll_id", "station_id", "datetime", "sunrise", "sunset")


def quarantine_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected archive responses, archive positions and polls with reasons.

    The rejected units are written to a quarantine table; the accepted ones
    are what the parse jobs return.
    """
    responses, polls = _tables(spark, data_dir, "archive_responses", "primary_polls")
    bad = F.coalesce("reason", "hourly.reason", "daily.reason").isNotNull()
    archive = staged(P.archive_positions(responses).where(bad), "rejected_positions")
    rejected = P.rejected_units(archive).unionByName(P.quarantine_polls(polls))
    path = new_location(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---- probes and inserts ----------------------------------------------------

def _current_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    polls, stations = _tables(spark, data_dir, "primary_polls", "stations")
    current = P.parse_current(polls)
    return local_times(current, stations, {"obs_utc": "datetime"})


def count_at_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows at each station time that provider A reported."""
    probes = _current_candidates(spark, data_dir).where(F.col("datetime").isNotNull())
    readings = scan_readings(spark, data_dir).select("station_id", "datetime")
    return count_at(readings, probes, ["station_id", "datetime"])


def insert_if_absent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings whose station time the table lacks, first poll per time.

    The whole observation rows are appended to a new table part.
    """
    candidates = current_rows(*_tables(spark, data_dir, "primary_polls", "precip_polls",
                                       "stations"))
    stored = scan_readings(spark, data_dir).select("id", "station_id", "datetime")
    inserted = insert_if_absent(candidates, stored, ["station_id", "datetime"],
                                ["polled_at", "poll_id"])
    path = new_location(spark, "readings_inserted")
    inserted.write.mode("errorifexists").parquet(f"{path}/polls")
    new_rows = spark.read.parquet(f"{path}/polls")
    append_rows(number_in_load_order(new_rows, stored), f"{path}/rows")
    return new_rows.select("poll_id", "station_id", "datetime")


# ---- loads -----------------------------------------------------------------

def newest_delivery(rows: DataFrame) -> DataFrame:
    """One of the accepted archive rows per natural key: that of the latest request."""
    picked = latest_per_key(rows, NATURAL_KEY, ["requested_at", "request_id", "position"])
    return picked.withColumn("is_processed", F.lit(False))


def staged(rows: DataFrame, kind: str = "parsed_rows") -> DataFrame:
    """The rows, stored so that later steps do not parse again."""
    path = new_location(rows.sparkSession, kind)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def archive_load(responses: DataFrame, readings: DataFrame, table_path: str | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """Load archive responses: new rows only, rejects quarantined, appended.

    Returns the rows whose natural key the table did not hold, numbered in
    load order. When paths are given, rejected units and new rows are written
    there. Each body is parsed once; rows and rejects are read from the stored
    positions.
    """
    positions = staged(P.archive_positions(responses), "archive_positions")
    new_rows = conform(absent_rows(positions, readings))
    if quarantine_path:
        P.rejected_units(positions).write.mode("append").parquet(quarantine_path)
    if table_path:
        append_rows(new_rows, table_path)
    return new_rows


def absent_rows(positions: DataFrame, readings: DataFrame,
                numbered_after: DataFrame | None = None) -> DataFrame:
    """Rows of stored archive positions that ``readings`` lack, numbered in load order.

    Each keeps the request_id that delivered it. ``readings`` may be the part of a table
    that covers the positions, if ``numbered_after`` is the whole.
    """
    rows = newest_delivery(P.accepted_rows(positions))
    absent = rows.join(readings.select(*NATURAL_KEY), NATURAL_KEY, "left_anti")
    return number_in_load_order(staged(absent), numbered_after or readings)


def archive_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive responses loaded into a new part of the observation table."""
    responses = _tables(spark, data_dir, "archive_responses")[0]
    readings = scan_readings(spark, data_dir)
    path = new_location(spark, "archive_load")
    archive_load(responses, readings, f"{path}/rows", f"{path}/quarantine")
    return conform(spark.read.parquet(f"{path}/rows"))


def current_rows(polls: DataFrame, polls_b: DataFrame, stations: DataFrame) -> DataFrame:
    """Current observation rows from paired provider A and B polls."""
    current = P.parse_current(polls).where(F.col("obs_utc").isNotNull())
    merged = P.merge_providers(current, P.precip_fields(polls_b))
    local = local_times(merged, stations, {"obs_utc": "datetime", "sunrise_utc": "sunrise",
                                           "sunset_utc": "sunset"})
    return local.withColumns({
        "data_type": F.lit("current"),
        "precipitation": F.col("rain"),
        "snowfall": F.col("snow"),
        "is_processed": F.lit(False),
    })


def current_load(polls: DataFrame, polls_b: DataFrame, stations: DataFrame,
                 readings: DataFrame, table_path: str | None = None) -> DataFrame:
    """Insert one current row per station time the table lacks.

    The earliest poll (``polled_at``, then ``poll_id``) of a station time wins;
    a time already stored, of any kind, is skipped.
    """
    rows = current_rows(polls, polls_b, stations)
    stored = readings.select("station_id", "datetime")
    inserted = insert_if_absent(rows, stored, ["station_id", "datetime"], ["polled_at", "poll_id"])
    out = conform(number_in_load_order(staged(inserted), readings))
    if table_path:
        append_rows(out, table_path)
    return out


def current_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider polls loaded into a new part of the observation table."""
    polls, polls_b, stations = _tables(spark, data_dir, "primary_polls", "precip_polls",
                                       "stations")
    readings = scan_readings(spark, data_dir)
    path = new_location(spark, "current_load")
    P.quarantine_polls(polls).write.mode("errorifexists").parquet(f"{path}/quarantine")
    current_load(polls, polls_b, stations, readings, f"{path}/rows")
    return conform(spark.read.parquet(f"{path}/rows"))


# ---- request tables --------------------------------------------------------

ARCHIVE_START = dt.date(2024, 1, 1)
ARCHIVE_END = dt.date(2024, 12, 31)
ROUND_AT = dt.datetime(2024, 12, 31, 12, 0, 0)


def archive_requests_job(spark: SparkSession, data_dir: str, start: dt.date = ARCHIVE_START,
                         end: dt.date = ARCHIVE_END, chunk_days: int = 7) -> DataFrame:
    """Archive requests per active station and week over a date range."""
    (stations,) = _tables(spark, data_dir, "stations")
    return archive_requests(stations, start, end, chunk_days)


def current_requests_job(spark: SparkSession, data_dir: str,
                         round_at: dt.datetime = ROUND_AT) -> DataFrame:
    """Current-conditions requests per active station and provider for one round."""
    (stations,) = _tables(spark, data_dir, "stations")
    return current_requests(stations, round_at)


def refetch_plan(readings: DataFrame, responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Date ranges whose hourly history is incomplete after loading ``responses``.

    Per station, every longest run of days with fewer than 24 stored hours
    between its first and last such day, with the hours it lacks and the
    station's place, ready for the next archive fetch.
    """
    loaded = P.archive_hourly_positions(responses).where(F.col("reason").isNull())
    times = (readings.where(F.col("data_type") == "hourly").select("station_id", "datetime")
             .unionByName(loaded.select("station_id", "datetime")))
    # One bit per hour of the day: repeated hours merge before the shuffle.
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("datetime"))
    days = (times.groupBy("station_id", F.to_date("datetime").alias("day"))
            .agg(F.bit_count(F.bit_or(hour_bit)).alias("hours"))
            .withColumn("full", F.col("hours") == 24))
    # A gap reaches from one complete day to the next, so complete days number the gaps.
    by_day = Window.partitionBy("station_id").orderBy("day")
    gaps = (days.withColumn("gap", F.count_if("full").over(by_day))
            .groupBy("station_id", "gap")
            .agg(F.min("day").alias("first"), F.max("day").alias("last"),
                 F.bool_or("full").alias("after_full"),
                 F.coalesce(F.sum(F.when(~F.col("full"), F.col("hours"))), F.lit(0))
                 .alias("stored")))
    by_gap = Window.partitionBy("station_id").orderBy("gap")
    start = F.when(F.col("after_full"), F.date_add("first", 1)).otherwise(F.col("first"))
    end = F.coalesce(F.date_sub(F.lead("first").over(by_gap), 1), F.col("last"))
    ranges = (gaps.withColumns({"start_date": start, "end_date": end})
              .where(F.col("start_date") <= F.col("end_date")))
    lacking = 24 * (F.datediff("end_date", "start_date") + 1) - F.col("stored")
    place = stations.select("station_id", "latitude", "longitude", "timezone")
    return (ranges.withColumn("missing_hours", lacking.cast("long"))
            .join(place, "station_id", "left")
            .select("station_id", "start_date", "end_date", "missing_hours", "latitude",
                    "longitude", "timezone"))


def refetch_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to ask the archive for next: date ranges that still lack hourly rows."""
    responses, stations = _tables(spark, data_dir, "archive_responses", "stations")
    return refetch_plan(scan_readings(spark, data_dir), responses, stations)


# ---- reference SQL (DuckDB) -----------------------------------------------

_POLLS_OK = ("polls AS (SELECT DISTINCT * FROM primary_polls WHERE http_status = 200 "
             "AND json_valid(body))")
CURRENT_SQL = _POLLS_OK + """,
cur AS (SELECT poll_id, station_id, polled_at,
  to_timestamp(TRY_CAST(json_extract(body, '$.dt') AS BIGINT)) AS obs_utc,
  to_timestamp(TRY_CAST(json_extract(body, '$.sys.sunrise') AS BIGINT)) AS sunrise_utc,
  to_timestamp(TRY_CAST(json_extract(body, '$.sys.sunset') AS BIGINT)) AS sunset_utc,
  TRY_CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temperature,
  TRY_CAST(json_extract(body, '$.main.feels_like') AS DOUBLE) AS apparent_temperature,
  TRY_CAST(json_extract(body, '$.main.humidity') AS DOUBLE) AS relative_humidity,
  TRY_CAST(json_extract(body, '$.main.pressure') AS DOUBLE) AS pressure,
  TRY_CAST(json_extract(body, '$.main.temp_max') AS DOUBLE) AS max_temperature,
  TRY_CAST(json_extract(body, '$.main.temp_min') AS DOUBLE) AS min_temperature,
  TRY_CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
  TRY_CAST(json_extract(body, '$.wind.deg') AS DOUBLE) AS wind_direction,
  TRY_CAST(json_extract(body, '$.weather[0].id') AS INTEGER) AS weather_code,
  json_extract_string(body, '$.weather[0].description') AS description
FROM polls)"""
PRECIP_SQL = """precip AS (SELECT DISTINCT poll_id, station_id,
  CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.current.precip_mm') AS DOUBLE)
       END AS rain,
  CASE WHEN json_valid(body) THEN coalesce(TRY_CAST(json_extract(body, '$.current.snow_mm')
       AS DOUBLE), 0.0) END AS snow,
  json_valid(body) AS parsed
FROM precip_polls)"""
_LOCAL = """loc AS (SELECT c.*, timezone(s.timezone, c.obs_utc) AS datetime
  FROM cur c LEFT JOIN stations s ON c.station_id = s.station_id)"""

PARSE_CURRENT_SQL = f"WITH {CURRENT_SQL} SELECT * EXCLUDE (polled_at) FROM cur"
JSON_FIELD_DEFAULTS_SQL = f"WITH {PRECIP_SQL} SELECT poll_id, station_id, rain, snow FROM precip"
MERGE_PROVIDERS_SQL = f"""
WITH {CURRENT_SQL}, {PRECIP_SQL}
SELECT c.poll_id, c.station_id, c.obs_utc, c.temperature, p.rain, coalesce(p.snow, 0.0) AS snow,
  p.poll_id IS NOT NULL AS has_b
FROM cur c LEFT JOIN (SELECT * FROM precip WHERE parsed) p
  ON c.station_id = p.station_id AND c.poll_id = p.poll_id
"""
EPOCH_TO_TIMESTAMP_SQL = f"""
WITH {CURRENT_SQL}
SELECT c.poll_id, c.station_id, timezone(s.timezone, c.obs_utc) AS datetime,
  timezone(s.timezone, c.sunrise_utc) AS sunrise, timezone(s.timezone, c.sunset_utc) AS sunset
FROM cur c LEFT JOIN stations s ON c.station_id = s.station_id
"""
COUNT_AT_TIMESTAMP_SQL = f"""
WITH {CURRENT_SQL}, {_LOCAL},
probes AS (SELECT DISTINCT station_id, datetime FROM loc WHERE datetime IS NOT NULL)
SELECT p.station_id, p.datetime, count(r.id) AS stored_rows
FROM probes p LEFT JOIN readings r ON r.station_id = p.station_id AND r.datetime = p.datetime
GROUP BY p.station_id, p.datetime
"""
INSERT_IF_ABSENT_SQL = f"""
WITH {CURRENT_SQL}, {_LOCAL},
firsts AS (SELECT poll_id, station_id, datetime FROM loc WHERE datetime IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station_id, datetime
                                      ORDER BY polled_at, poll_id) = 1)
SELECT f.* FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM readings r
                  WHERE r.station_id = f.station_id AND r.datetime = f.datetime)
"""
ARCHIVE_REQUESTS_SQL = """
WITH s AS (SELECT * FROM stations WHERE active = true),
c AS (SELECT CAST(generate_series AS DATE) AS chunk_start
      FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 7 DAY))
SELECT s.station_id, c.chunk_start,
  least(CAST(c.chunk_start + 6 AS DATE), DATE '2024-12-31') AS chunk_end,
  s.latitude, s.longitude, s.timezone
FROM s CROSS JOIN c
"""


def _archive_positions_sql(obj: str, fields: list[str], time_rule: str) -> str:
    lens = ", ".join(f"coalesce(json_array_length(o, '$.{f}'), 0)" for f in fields)
    return f"""ok AS (SELECT DISTINCT request_id, station_id, requested_at, body
                 FROM archive_responses WHERE http_status = 200 AND json_valid(body)),
o AS (SELECT request_id, station_id, requested_at, json_extract(body, '$.{obj}') AS o FROM ok),
l AS (SELECT *, [{lens}] AS lens FROM o),
p AS (SELECT *, CAST(unnest(range(0, CAST(list_max(lens) AS BIGINT))) AS INTEGER) AS position FROM l
      WHERE list_max(lens) > 0),
v AS (SELECT *, json_extract_string(o, '$.time[' || position || ']') AS raw,
        {time_rule} AS datetime, position < list_min(lens) AS long_enough FROM p)"""


def _elem(field: str, t: str = "DOUBLE") -> str:
    return f"TRY_CAST(json_extract(o, '$.{field}[' || position || ']') AS {t})"


_HOURLY_TIME = ("CASE WHEN regexp_matches(raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2})?$') "
                "THEN TRY_CAST(replace(raw, 'T', ' ') AS TIMESTAMP) END")
_DAILY_TIME = ("CASE WHEN regexp_matches(raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
               "THEN CAST(TRY_CAST(raw AS DATE) AS TIMESTAMP) END")


def _sun(field: str) -> str:
    s = f"json_extract_string(o, '$.{field}[' || position || ']')"
    return (f"CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN TRY_CAST(replace({s}, 'T', ' ') AS TIMESTAMP) END")


_HOURLY_POS = _archive_positions_sql("hourly", list(P.HOURLY_FIELDS), _HOURLY_TIME.replace(
    "raw", "json_extract_string(o, '$.time[' || position || ']')"))
_DAILY_POS = _archive_positions_sql("daily", list(P.DAILY_FIELDS), _DAILY_TIME.replace(
    "raw", "json_extract_string(o, '$.time[' || position || ']')"))

PARSE_ARCHIVE_HOURLY_SQL = f"""
WITH {_HOURLY_POS}
SELECT request_id, station_id, position, datetime,
  {_elem('temperature_2m')} AS temperature, {_elem('relative_humidity_2m')} AS relative_humidity,
  {_elem('apparent_temperature')} AS apparent_temperature,
  {_elem('precipitation')} AS precipitation, {_elem('snowfall')} AS snowfall,
  {_elem('surface_pressure')} AS pressure, {_elem('windspeed_10m')} AS wind_speed,
  {_elem('winddirection_10m')} AS wind_direction,
  TRY_CAST({_elem('weathercode')} AS INTEGER) AS weather_code
FROM v WHERE datetime IS NOT NULL AND long_enough
"""
REFETCH_PLAN_SQL = f"""
WITH loaded AS ({PARSE_ARCHIVE_HOURLY_SQL}),
hours AS (SELECT station_id, date_trunc('hour', datetime) AS h FROM readings
          WHERE data_type = 'hourly'
          UNION SELECT station_id, date_trunc('hour', datetime) FROM loaded),
days AS (SELECT station_id, CAST(h AS DATE) AS day, count(*) AS n FROM hours GROUP BY 1, 2),
calendar AS (SELECT station_id, CAST(unnest(generate_series(
               CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
               AS day FROM days GROUP BY station_id),
short AS (SELECT c.station_id, c.day, 24 - coalesce(d.n, 0) AS lacking
          FROM calendar c LEFT JOIN days d ON d.station_id = c.station_id AND d.day = c.day
          WHERE coalesce(d.n, 0) < 24),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER)
           AS run FROM short),
ranges AS (SELECT station_id, min(day) AS start_date, max(day) AS end_date,
             CAST(sum(lacking) AS BIGINT) AS missing_hours FROM runs GROUP BY station_id, run)
SELECT r.*, s.latitude, s.longitude, s.timezone
FROM ranges r LEFT JOIN stations s ON s.station_id = r.station_id
"""
PARSE_ARCHIVE_DAILY_SQL = f"""
WITH {_DAILY_POS}
SELECT request_id, station_id, position, datetime,
  TRY_CAST({_elem('weathercode')} AS INTEGER) AS weather_code,
  {_elem('temperature_2m_max')} AS max_temperature,
  {_elem('temperature_2m_min')} AS min_temperature,
  {_elem('apparent_temperature_max')} AS mean_apparent_temp,
  {_elem('precipitation_sum')} AS precipitation_sum, {_elem('snowfall_sum')} AS snowfall_sum,
  {_elem('windspeed_10m_max')} AS max_wind_speed,
  {_elem('winddirection_10m_dominant')} AS dominant_wind_dir,
  {_sun('sunrise')} AS sunrise, {_sun('sunset')} AS sunset
FROM v WHERE datetime IS NOT NULL AND long_enough
"""
PARSE_ISO_TIME_SQL = f"""
WITH {_HOURLY_POS}
SELECT request_id, position, raw, datetime FROM v
WHERE position < coalesce(json_array_length(o, '$.time'), 0)
"""
NORMALIZE_SUN_TIMES_SQL = f"""
WITH {_DAILY_POS}
SELECT request_id, position, {_sun('sunrise')} AS sunrise, {_sun('sunset')} AS sunset FROM v
"""
QUARANTINE_PAYLOADS_SQL = f"""
WITH hourly AS (
  WITH {_HOURLY_POS}
  SELECT 'archive' AS source, 'hourly' AS object, request_id AS record_id, position,
    CASE WHEN datetime IS NULL THEN 'bad_timestamp' ELSE 'short_array' END AS reason
  FROM v WHERE datetime IS NULL OR NOT long_enough),
daily AS (
  WITH {_DAILY_POS}
  SELECT 'archive' AS source, 'daily' AS object, request_id AS record_id, position,
    CASE WHEN datetime IS NULL THEN 'bad_timestamp' ELSE 'short_array' END AS reason
  FROM v WHERE datetime IS NULL OR NOT long_enough),
whole AS (
  SELECT DISTINCT 'archive' AS source, 'response' AS object, request_id AS record_id,
    CAST(NULL AS INTEGER) AS position,
    CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'bad_json' END AS reason
  FROM archive_responses WHERE http_status <> 200 OR NOT json_valid(body)),
polls AS (
  SELECT DISTINCT 'current' AS source, 'poll' AS object, poll_id AS record_id,
    CAST(NULL AS INTEGER) AS position,
    CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT json_valid(body) THEN 'bad_json'
         ELSE 'bad_timestamp' END AS reason
  FROM primary_polls
  WHERE http_status <> 200 OR NOT json_valid(body)
     OR TRY_CAST(json_extract(body, '$.dt') AS BIGINT) IS NULL)
SELECT * FROM whole UNION ALL SELECT * FROM hourly UNION ALL SELECT * FROM daily
UNION ALL SELECT * FROM polls
"""
