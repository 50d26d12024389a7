"""Forecast refresh on the ingest stream.

After each micro-batch of provider polls is loaded, the three models are
retrained on the observation table (stored rows plus everything the stream
has inserted) and the seven-day forecast files are replaced. Production runs
use a four-hour processing-time trigger; ``availableNow`` processes what has
landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxframe.plans.publish import forecast, publish
from wxframe.session import apply_defaults, new_location
from wxframe.sources.tables import (
    PRIMARY_POLLS_SCHEMA, clean_measures, read_table, scan_readings, table_path,
)
from wxframe.streaming.common import file_stream, batch_dir, run_stream
from wxframe.streaming.ingest import ingest_batch_handler, ingested_rows

REFRESH_TRIGGER = {"processingTime": "4 hours"}


def refresh_handler(spark: SparkSession, data_dir: str, sink: str):
    ingest = ingest_batch_handler(spark, data_dir, f"{sink}/ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        codes = read_table(spark, data_dir, "condition_codes")
        ingest(batch, batch_id)
        table = scan_readings(spark, data_dir).unionByName(
            clean_measures(ingested_rows(spark, f"{sink}/ingest")))
        rows = forecast(table, codes, model_path=batch_dir(f"{sink}/models", batch_id))
        rows.write.mode("overwrite").parquet(batch_dir(f"{sink}/forecasts", batch_id))
        publish(rows, f"{sink}/published")

    return handle


def start_refresh_stream(spark: SparkSession, polls_path: str, data_dir: str, sink: str,
                         trigger: dict | None = None, max_files: int | None = None):
    """Start ingest-then-republish over poll files landing in ``polls_path``."""
    apply_defaults(spark)
    stream = file_stream(spark, polls_path, PRIMARY_POLLS_SCHEMA, max_files)
    return run_stream(stream, refresh_handler(spark, data_dir, sink),
                      f"{sink}/_checkpoint", trigger or REFRESH_TRIGGER)


def stream_forecast_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed polls, retrain and republish; return the latest forecast."""
    sink = new_location(spark, "stream_forecast")
    start_refresh_stream(spark, table_path(data_dir, "primary_polls"), data_dir, sink,
                         trigger={"availableNow": True}).awaitTermination()
    latest = spark.read.parquet(f"{sink}/forecasts")
    newest = latest.agg({"batch": "max"}).first()[0]
    return latest.where(latest.batch == newest).select("station_id", "date", "desc", "temp", "hum")
