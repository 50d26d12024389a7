"""Continuous current-conditions ingest: provider polls as they land.

Each micro-batch of provider A polls is paired with provider B, converted to
station wall time and inserted where the station has no row at that time,
neither in the stored table nor in rows inserted by earlier batches.
Unparseable polls go to a quarantine folder with a reason.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession

from wxframe.operators.store import conform, insert_if_absent, number_in_load_order
from wxframe.plans.ingest import CURRENT_SQL, PRECIP_SQL, current_rows
from wxframe.session import apply_defaults, new_location
from wxframe.sources import payloads as P
from wxframe.sources.tables import (
    PRIMARY_POLLS_SCHEMA, READINGS_SCHEMA, read_table, scan_readings, table_path,
)
from wxframe.streaming.common import batch_dir, file_stream, read_batches, run_stream, write_batch

OUTPUT = ["station_id", "datetime", "data_type", "temperature", "relative_humidity", "pressure",
          "precipitation", "snowfall", "weather_code", "description"]


def ingest_batch_handler(spark: SparkSession, data_dir: str, sink: str):
    """The per-batch function: quarantine, pair, convert, insert if absent.

    The tables are opened in every batch, because a DataFrame keeps the list of
    files it was opened with and would not see what lands later.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        polls_b = read_table(spark, data_dir, "precip_polls")
        stations = read_table(spark, data_dir, "stations")
        stored = scan_readings(spark, data_dir).select("id", "station_id", "datetime")
        write_batch(P.quarantine_polls(batch), f"{sink}/quarantine", batch_id)
        earlier = read_batches(spark, f"{sink}/rows", copy.deepcopy(READINGS_SCHEMA),
                               before=batch_id).select("id", "station_id", "datetime")
        rows = current_rows(batch, polls_b, stations)
        known = stored.unionByName(earlier)
        inserted = insert_if_absent(rows, known,
                                    ["station_id", "datetime"], ["polled_at", "poll_id"])
        write_batch(inserted, f"{sink}/parsed", batch_id)
        new_rows = spark.read.parquet(batch_dir(f"{sink}/parsed", batch_id))
        write_batch(conform(number_in_load_order(new_rows, known)), f"{sink}/rows", batch_id)

    return handle


def start_ingest_stream(spark: SparkSession, polls_path: str, data_dir: str, sink: str,
                        trigger: dict | None = None, max_files: int | None = None):
    """Start the ingest stream over poll files landing in ``polls_path``."""
    apply_defaults(spark)
    stream = file_stream(spark, polls_path, PRIMARY_POLLS_SCHEMA, max_files)
    return run_stream(stream, ingest_batch_handler(spark, data_dir, sink),
                      f"{sink}/_checkpoint", trigger)


def ingested_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the stream has inserted so far."""
    return read_batches(spark, f"{sink}/rows", copy.deepcopy(READINGS_SCHEMA))


def stream_ingest_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream over all landed polls and return the inserted rows."""
    sink = new_location(spark, "stream_ingest")
    query = start_ingest_stream(spark, table_path(data_dir, "primary_polls"), data_dir, sink)
    query.awaitTermination()
    return ingested_rows(spark, sink).select(*OUTPUT)



# ---- reference SQL (DuckDB) -----------------------------------------------

STREAM_INGEST_DEDUP_SQL = f"""
WITH {CURRENT_SQL}, {PRECIP_SQL},
m AS (SELECT c.*, p.rain, coalesce(p.snow, 0.0) AS snow
      FROM cur c LEFT JOIN (SELECT * FROM precip WHERE parsed) p
        ON c.station_id = p.station_id AND c.poll_id = p.poll_id),
loc AS (SELECT m.*, timezone(s.timezone, m.obs_utc) AS datetime
        FROM m LEFT JOIN stations s ON m.station_id = s.station_id),
firsts AS (SELECT * FROM loc WHERE datetime IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station_id, datetime
                                      ORDER BY polled_at, poll_id) = 1)
SELECT station_id, datetime, 'current' AS data_type, temperature, relative_humidity, pressure,
  rain AS precipitation, snow AS snowfall, weather_code, description
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM readings r
                  WHERE r.station_id = f.station_id AND r.datetime = f.datetime)
"""
