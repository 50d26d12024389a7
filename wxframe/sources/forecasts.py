"""Forecast files: CSV with a header, sorted by station, a new set per run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxframe.functions import parse_iso_date

FORECAST_FILE_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("hum", T.DoubleType()),
])

# NULL has a mark of its own, so that empty text survives. Text that begins like the
# mark gets one more backslash. Quotes are doubled, as other CSV readers expect.
NULL_MARK = "\\N"
TEXT_AS_IS = {"header": True, "nullValue": NULL_MARK, "escape": '"', "multiLine": True,
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
TEXTS = ["date", "desc"]
# A file with line breaks in its texts is read by one task, so files are kept small.
FILE_LINES = 1_000_000


def write_forecast_csv(forecast: DataFrame, path: str) -> None:
    """Write forecast files to the new folder ``path``: header, no index column.

    The files hold ranges of stations, each station's lines in order. A folder
    that exists is refused; ``publish_forecast`` replaces an earlier forecast.
    """
    order = ["station_id", "line_no"]
    marked = {c: F.when(F.col(c).cast("string").startswith("\\"), F.concat(F.lit("\\"), c))
              .otherwise(F.col(c).cast("string")) for c in TEXTS}
    (forecast.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumns(marked).select(*FORECAST_FILE_SCHEMA.names)
     .write.mode("errorifexists").options(**TEXT_AS_IS, maxRecordsPerFile=FILE_LINES).csv(path))


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read forecast files back with an explicit schema; dates stay text."""
    lines = spark.read.schema(FORECAST_FILE_SCHEMA).options(**TEXT_AS_IS).csv(path)
    return lines.withColumns({c: F.when(F.col(c).startswith("\\"), F.substring(c, 2, 1 << 30))
                              .otherwise(F.col(c)) for c in TEXTS})


def _run_folder(path: str, run_at: dt.datetime) -> str:
    return f"{path}/run-{run_at:%Y%m%dT%H%M%S%f}"


def publish_forecast(forecast: DataFrame, path: str, run_at: dt.datetime | None = None) -> None:
    """Make ``forecast`` the one that readers of ``path`` see.

    The files go to a folder of their own, and only when all are written is the
    run entered in ``path/runs``. Until then readers keep the earlier forecast,
    so a run that fails half-way leaves it in force. Files of earlier runs stay
    for jobs still reading them.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    write_forecast_csv(forecast, _run_folder(path, run_at))
    forecast.sparkSession.createDataFrame([(run_at,)], "run_at timestamp_ntz").coalesce(
        1).write.mode("append").parquet(f"{path}/runs")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete forecast under ``path``, with its run time and line numbers.

    Lines are numbered from 0 per station in order of their date text.
    """
    run_at = spark.read.parquet(f"{path}/runs").agg(F.max("run_at")).first()[0]
    lines = read_forecast_csv(spark, _run_folder(path, run_at))
    by_date = Window.partitionBy("station_id").orderBy("date", "desc", "temp", "hum")
    return lines.withColumns({"run_at": F.lit(run_at).cast("timestamp_ntz"),
                              "line_no": F.row_number().over(by_date) - 1})


def with_parsed_date(df: DataFrame, src: str = "date", out: str = "date") -> DataFrame:
    """'YYYY-MM-DD' of a real calendar date as a date; anything else NULL."""
    return df.withColumn(out, parse_iso_date(F.col(src)))
