"""Repeated runs of the observation table's jobs keep what earlier runs stored."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from wxframe.plans import features as feat
from wxframe.plans import ingest
from wxframe.sources import payloads
from wxframe.sources.forecasts import read_forecast_csv, write_forecast_csv
from wxframe.sources.tables import (
    ARCHIVE_RESPONSES_SCHEMA, PRIMARY_POLLS_SCHEMA, read_table, scan_enriched,
    scan_readings, table_path,
)
from wxframe.streaming.features import _latest_state


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_second_enrichment_keeps_the_first_ones_features(spark, small_dir, tmp_path):
    readings = scan_readings(spark, small_dir)
    codes = read_table(spark, small_dir, "condition_codes")
    middle = readings.where("is_processed = false").approxQuantile("id", [0.5], 0.0)[0]
    folder = str(tmp_path)
    first = feat.processed_snapshot(readings.where(F.col("id") <= middle), codes).drop("part")
    first.write.parquet(table_path(folder, "readings"))
    codes.write.parquet(table_path(folder, "condition_codes"))
    readings.where(F.col("id") > middle).write.mode("append").parquet(table_path(folder, "readings"))
    stored = scan_enriched(spark, folder)
    second = feat.processed_snapshot(stored, codes)
    columns = ["id", *feat.DERIVED_COLUMNS]
    done = first.where("hour_period is not null")
    assert done.count() > 0
    assert rows(second.join(done.select("id"), "id", "left_semi"), *columns) == rows(done, *columns)
    new = readings.where((F.col("id") > middle) & (F.col("is_processed") == F.lit(False)))
    assert new.count() == second.where("part = 'updated'").count() > 0

    repaired = feat.repaired_snapshot(second.drop("part"), codes)
    newest = feat.latest_repairs(stored, codes)
    fixed = repaired.where("part = 'repaired'")
    assert rows(fixed, "id", *feat.REPAIRED_COLUMNS) == rows(newest, "id", *feat.REPAIRED_COLUMNS)
    others = repaired.where("part = 'unchanged'")
    assert repaired.count() == readings.count()
    assert rows(others, *columns) == rows(second.join(newest, "id", "left_anti"), *columns)


def test_absent_array_and_distant_time_are_quarantined(spark):
    day = dt.date(2024, 1, 1)
    at = dt.datetime(2024, 1, 2)
    hourly = {name: [1.0] for name in payloads.HOURLY_FIELDS} | {"time": ["2024-01-01T00:00"]}
    short = {k: v for k, v in hourly.items() if k != "windspeed_10m"}
    responses = spark.createDataFrame(
        [(i, 5, at, day, day, "UTC", 200, json.dumps({"hourly": h, "daily": {}}))
         for i, h in enumerate([hourly, short])], ARCHIVE_RESPONSES_SCHEMA)
    assert [r.request_id for r in payloads.parse_archive_hourly(responses).collect()] == [0]
    assert rows(payloads.quarantine_archive(responses), "record_id", "object", "reason") == [
        (1, "hourly", "short_array")]
    polls = spark.createDataFrame(
        [(i, 5, at, 200, json.dumps({"dt": t, "main": {"temp": 3.0}}))
         for i, t in enumerate([1704067200, 10 ** 14])], PRIMARY_POLLS_SCHEMA)
    assert rows(payloads.parse_current(polls).where("obs_utc is not null"), "poll_id") == [(0,)]
    assert rows(payloads.quarantine_polls(polls), "record_id", "reason") == [(1, "bad_timestamp")]


def test_forecast_text_survives_the_file(spark, tmp_path):
    lines = [(1, i, date, desc, 1.5, None) for i, (date, desc) in enumerate(
        [("2024-01-01", " clear "), ("", 'say "rain"'), (None, None), (" ", "a,b"), ("NaT", ""), ("\\N", "\\\\N"), ("a\nb\r\nc\r", '\\"\n"'), ("é\t", "\\"),
         ("\n", 'ends in a quote"')])]
    df = spark.createDataFrame(lines, "station_id long, line_no int, date string, desc string, "
                                      "temp double, hum double")
    write_forecast_csv(df, str(tmp_path / "f"))
    columns = ["station_id", "date", "desc", "temp", "hum"]
    assert rows(read_forecast_csv(spark, str(tmp_path / "f")), *columns) == rows(df, *columns)


def test_loads_number_new_rows_after_the_table(spark, small_dir):
    largest = scan_readings(spark, small_dir).agg(F.max("id")).first()[0]
    for job in (ingest.archive_load_job, ingest.current_load_job):
        got = job(spark, small_dir)
        ids = [r.id for r in got.orderBy("datetime", "id").select("id").collect()]
        assert ids == list(range(largest + 1, largest + 1 + len(ids))) and ids


def test_missing_stream_state_is_an_error(spark, tmp_path):
    assert _latest_state(spark, str(tmp_path), 0).count() == 0
    with pytest.raises(FileNotFoundError):
        _latest_state(spark, str(tmp_path), 1)
