"""Per-reading features on a stream of stored readings.

Readings arrive in load (id) order. A reading older than the newest reading
already seen for its station is late: it goes to a late table for the batch
repair job. Every other reading gets its lag, strict three-row mean and
percent change from earlier readings exactly once.

State per station, kept as one versioned table per batch: the newest time
seen, the last two on-time readings and the last present temperature. A
batch reads the state of the batch before it, so a replayed batch computes
the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxframe.operators import windows as W
from wxframe.operators.series import prev_value, series_apply
from wxframe.plans.sqltext import CLEAN_READINGS, SERIES_WINDOW
from wxframe.session import apply_defaults, new_location
from wxframe.sources.tables import READINGS_SCHEMA, clean_measures, table_path
from wxframe.streaming.common import (
    batch_dir, file_stream, path_exists, read_batches, run_stream, write_batch,
)

FEATURES = ["temperature_lag_1", "temperature_rolling_mean_3", "temperature_pct_change"]
HISTORY = 2

STATE_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("kind", T.StringType()),  # 'newest', 'tail' or 'carry'
    T.StructField("id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
])
FEATURE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in FEATURES],
])
LATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("newest_before", T.TimestampNTZType()),
])


def _latest_state(spark: SparkSession, sink: str, batch_id: int) -> DataFrame:
    """The state written by the batch before ``batch_id`` (ids are contiguous)."""
    previous = batch_dir(f"{sink}/state", batch_id - 1)
    if batch_id == 0:
        return spark.createDataFrame([], STATE_SCHEMA)
    if not path_exists(spark, previous):
        raise FileNotFoundError(f"the state of the batch before is missing: {previous}")
    return spark.read.schema(STATE_SCHEMA).parquet(previous)


def feature_batch(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(features of on-time rows, late rows, new state) for one batch."""
    rows = clean_measures(batch.select("id", "station_id", "datetime", "temperature"))
    newest = state.where(F.col("kind") == "newest").select(
        "station_id", F.lit(None).cast("long").alias("id"), "datetime")
    # Late rows: older than the newest time among earlier-loaded rows,
    # earlier batches included (their newest time is loaded before all).
    probe = rows.select("station_id", "id", "datetime").unionByName(
        newest.withColumn("id", F.lit(-(2 ** 63)).cast("long")))
    late = W.late_arrivals(probe).where(F.col("id") > F.lit(-(2 ** 63)))
    on_time = rows.join(late.select("id"), "id", "left_anti")

    tail = state.where(F.col("kind") == "tail").select("id", "station_id", "datetime",
                                                       "temperature")
    carry = state.where(F.col("kind") == "carry").select(
        "station_id", F.col("temperature").alias("_carry_t"))
    series = (on_time.withColumn("_new", F.lit(True))
              .unionByName(tail.withColumn("_new", F.lit(False)))
              .join(carry, "station_id", "left"))

    def compute(frame, w, wd):
        frame = frame.withColumn(prev_value("temperature"),
                                 F.coalesce(F.col(prev_value("temperature")), F.col("_carry_t")))
        return W.combine(
            W.lag_columns({"temperature_lag_1": "temperature"}),
            W.rolling_columns({"temperature_rolling_mean_3": "temperature"}, strict=True),
            W.change_columns({"temperature_pct_change": "temperature"}),
        )(frame, w, wd)

    feats = series_apply(series, compute, lookback=HISTORY, carry_forward=["temperature"])
    feats = feats.where("_new").select(*FEATURE_SCHEMA.fieldNames())

    # New state: newest time over everything seen, last on-time rows, last
    # present temperature.
    seen = rows.select("station_id", "datetime").unionByName(newest.select("station_id",
                                                                           "datetime"))
    new_newest = seen.groupBy("station_id").agg(F.max("datetime").alias("datetime")).select(
        "station_id", F.lit("newest").alias("kind"), F.lit(None).cast("long").alias("id"),
        "datetime", F.lit(None).cast("double").alias("temperature"))
    pool = on_time.unionByName(tail)
    w = Window.partitionBy("station_id").orderBy(F.desc("datetime"), F.desc("id"))
    new_tail = (pool.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= HISTORY)
                .select("station_id", F.lit("tail").alias("kind"), "id", "datetime",
                        "temperature"))
    present = pool.where(F.col("temperature").isNotNull()).groupBy("station_id").agg(
        F.max_by("temperature", F.struct("datetime", "id")).alias("temperature"))
    new_carry = (present.join(carry, "station_id", "full")
                 .select("station_id", F.lit("carry").alias("kind"),
                         F.lit(None).cast("long").alias("id"),
                         F.lit(None).cast("timestamp_ntz").alias("datetime"),
                         F.coalesce("temperature", "_carry_t").alias("temperature")))
    new_state = new_newest.unionByName(new_tail).unionByName(new_carry)
    return feats, late, new_state


def features_batch_handler(spark: SparkSession, sink: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        state = _latest_state(spark, sink, batch_id)
        feats, late, new_state = feature_batch(batch, state)
        write_batch(feats, f"{sink}/features", batch_id)
        write_batch(late, f"{sink}/late", batch_id)
        write_batch(new_state, f"{sink}/state", batch_id)
    return handle


def start_feature_stream(spark: SparkSession, readings_path: str, sink: str,
                         trigger: dict | None = None, max_files: int | None = None):
    """Start the feature stream over reading files landing in ``readings_path``."""
    apply_defaults(spark)
    stream = file_stream(spark, readings_path, READINGS_SCHEMA, max_files)
    return run_stream(stream, features_batch_handler(spark, sink),
                      f"{sink}/_checkpoint", trigger)


def streamed_features(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, f"{sink}/features",
                        T.StructType(list(FEATURE_SCHEMA.fields)))


def late_rows(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, f"{sink}/late", T.StructType(list(LATE_SCHEMA.fields)))


def stream_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature stream over the stored readings; on-time rows' features."""
    sink = new_location(spark, "stream_features")
    start_feature_stream(spark, table_path(data_dir, "readings"), sink).awaitTermination()
    return streamed_features(spark, sink)


# ---- reference SQL (DuckDB) -----------------------------------------------

STREAM_FEATURES_SQL = f"""
WITH {CLEAN_READINGS},
m AS (SELECT *, max(datetime) OVER (PARTITION BY station_id ORDER BY id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb
      FROM clean),
ok AS (SELECT * FROM m WHERE nb IS NULL OR datetime >= nb),
f AS (SELECT *, last_value(temperature IGNORE NULLS) OVER (
        {SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ft FROM ok)
SELECT id, station_id, datetime, lag(temperature) OVER w AS temperature_lag_1,
  CASE WHEN count(temperature) OVER w3 = 3 THEN avg(temperature) OVER w3 END
    AS temperature_rolling_mean_3,
  ft / nullif(lag(ft) OVER w, 0) - 1 AS temperature_pct_change
FROM f WINDOW w AS ({SERIES_WINDOW}),
  w3 AS ({SERIES_WINDOW} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
