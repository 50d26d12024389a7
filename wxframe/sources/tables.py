"""Declared schemas of the stored tables and their readers.

Every job reads through these functions so the schema is fixed in one place
and never inferred. Parquet column pruning and filter pushdown still apply:
callers select and filter after the read and Catalyst pushes both into the
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("weather_code", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("relative_humidity", T.DoubleType()),
    T.StructField("apparent_temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("snowfall", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_direction", T.DoubleType()),
    T.StructField("max_temperature", T.DoubleType()),
    T.StructField("min_temperature", T.DoubleType()),
    T.StructField("sunrise", T.TimestampNTZType()),
    T.StructField("sunset", T.TimestampNTZType()),
    T.StructField("mean_apparent_temp", T.DoubleType()),
    T.StructField("precipitation_sum", T.DoubleType()),
    T.StructField("snowfall_sum", T.DoubleType()),
    T.StructField("max_wind_speed", T.DoubleType()),
    T.StructField("dominant_wind_dir", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("is_processed", T.BooleanType()),
])

# Feature columns that enrichment stores beside a reading.
FEATURE_FIELDS = [
    T.StructField("weather_description", T.StringType()),
    T.StructField("hour_period", T.StringType()),
    T.StructField("precipitation_situation", T.IntegerType()),
    *[T.StructField(name, T.DoubleType()) for name in (
        "max_min_temp_diff", "temp_apparent_diff", "daily_avg_temp", "daylight_duration",
        "temperature_rolling_mean_3", "temperature_pct_change", "temperature_lag_1",
        "humidity_rolling_mean_3", "humidity_pct_change", "humidity_lag_1",
        "apparent_rolling_mean_3", "apparent_lag_1", "precipitation_lag_1",
        "pressure_rolling_mean_3", "pressure_pct_change", "pressure_lag_1",
        "wind_speed_rolling_mean_3", "wind_speed_lag_1",
        "wind_direction_sin", "wind_direction_cos")],
]
ENRICHED_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, *FEATURE_FIELDS])

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# The measures stored as doubles, in table order.
MEASURES = [f.name for f in READINGS_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

# Columns each row kind fills (besides id, station_id, datetime, data_type).
POINT_MEASURES = ["temperature", "relative_humidity", "apparent_temperature", "precipitation",
                  "snowfall", "pressure", "wind_speed", "wind_direction"]
DAILY_AGGREGATES = ["mean_apparent_temp", "precipitation_sum", "snowfall_sum", "max_wind_speed",
                    "dominant_wind_dir"]
KIND_COLUMNS = {
    "hourly": ["weather_code", *POINT_MEASURES],
    "daily": ["weather_code", "max_temperature", "min_temperature", "sunrise", "sunset",
              *DAILY_AGGREGATES],
    "current": ["weather_code", *POINT_MEASURES, "max_temperature", "min_temperature", "sunrise",
                "sunset", "description"],
}

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("utc_offset_minutes", T.IntegerType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("active", T.BooleanType()),
])

CONDITION_CODES_SCHEMA = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("variant", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("icon", T.StringType()),
])

ARCHIVE_RESPONSES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PRIMARY_POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PRECIP_POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PUBLISHED_FORECASTS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("hum", T.DoubleType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "condition_codes": CONDITION_CODES_SCHEMA,
    "archive_responses": ARCHIVE_RESPONSES_SCHEMA,
    "primary_polls": PRIMARY_POLLS_SCHEMA,
    "precip_polls": PRECIP_POLLS_SCHEMA,
    "published_forecasts": PUBLISHED_FORECASTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: one parquet dataset per name in a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def null_if_nan(c: Column | str) -> Column:
    """NaN becomes NULL: missing is always NULL inside the library.

    Spark orders NaN above every number, so ``NaN > 0`` is true; converting on
    entry keeps predicates and aggregates on the SQL meaning of missing.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_measures(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the given (default: all measure) columns."""
    cols = [c for c in (columns or MEASURES) if c in df.columns]
    return df.withColumns({c: null_if_nan(c) for c in cols})


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table with its declared schema and NaN read as NULL."""
    return clean_measures(read_table(spark, data_dir, "readings"))


def scan_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation table with its stored features.

    Rows that were never enriched, and tables without these columns, have NULLs.
    """
    path = table_path(data_dir, "readings")
    return clean_measures(spark.read.schema(ENRICHED_SCHEMA).parquet(path))


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table version to a new folder; an existing folder is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
