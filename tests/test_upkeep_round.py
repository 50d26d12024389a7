"""One round of table upkeep, the nowcast and the forecast cards."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wxframe.plans import models as M
from wxframe.plans import nowcast as N
from wxframe.plans.features import DERIVED_COLUMNS, derived_features
from wxframe.plans.ingest import refetch_plan
from wxframe.plans.publish import forecast_cards_job
from wxframe.sources.fetch import polls_by_provider
from wxframe.sources.forecasts import read_published
from wxframe.sources.tables import (
    READINGS_SCHEMA, read_table, scan_readings,
)

NOON = dt.datetime(2024, 5, 1, 12)


def table_rows(spark, rows, schema=READINGS_SCHEMA):
    """Observation rows from dicts; columns left out are NULL."""
    return spark.createDataFrame([[r.get(f.name) for f in schema.fields] for r in rows], schema)


def test_error_reply_of_the_second_provider_is_no_reply(spark):
    replies = spark.createDataFrame(
        [(1, 7, "A", NOON, 500, ""), (1, 7, "B", NOON, 503, ""), (2, 7, "B", NOON, 200, "{}")],
        "poll_id long, station_id long, provider string, polled_at timestamp, http_status int, "
        "body string")
    a, b = polls_by_provider(replies)
    assert [r.http_status for r in a.collect()] == [500]
    assert [r.poll_id for r in b.collect()] == [2]


def test_refetch_plan_joins_absent_and_partial_days(spark, small_dir):
    def hours(station, day, n):
        return [{"station_id": station, "datetime": dt.datetime(2024, 5, day, h, 30),
                 "data_type": "hourly"} for h in range(n)]
    readings = table_rows(spark, [
        *hours(1, 1, 24), *hours(1, 4, 20), *hours(1, 5, 24), *hours(1, 5, 3), *hours(1, 6, 1),
        *hours(2, 1, 24), *hours(2, 2, 24),
        {"station_id": 3, "datetime": NOON, "data_type": "daily"}])
    responses = read_table(spark, small_dir, "archive_responses").limit(0)
    got = refetch_plan(readings, responses, read_table(spark, small_dir, "stations").limit(0))
    assert sorted((r.station_id, r.start_date.day, r.end_date.day, r.missing_hours, r.timezone)
                  for r in got.collect()) == [(1, 2, 4, 52, None), (1, 6, 6, 23, None)]


def test_nowcast_uses_saved_models(spark, small_dir, tmp_path, monkeypatch):
    readings = scan_readings(spark, small_dir)
    codes = read_table(spark, small_dir, "condition_codes")
    path = str(tmp_path / "models")
    N.fit_models(readings, codes, path)
    monkeypatch.setattr(M, "fit_regressor", None)
    monkeypatch.setattr(N, "fit_models", None)
    got = {r.station_id: r for r in N.nowcast_job(spark, small_dir, path).collect()}
    assert got == {r.station_id: r for r in N.nowcast_job(spark, small_dir, path).collect()}
    long_enough = readings.groupBy("station_id").count().where("count >= 10").collect()
    assert {r.station_id for r in long_enough} <= set(got)
    labels = {r.label for r in codes.where("variant = 'model'").collect()}
    assert all(r.desc in labels and abs(r.temp) < 100 and abs(r.hum) < 200 for r in got.values())
    mean = readings.agg(F.avg("temperature")).first()[0]
    last = readings.where("temperature IS NOT NULL").groupBy("station_id").agg(
        F.max_by("temperature", F.struct("datetime", "id")).alias("t")).collect()
    assert (sum((got[r.station_id].temp - r.t) ** 2 for r in last if r.station_id in got)
            < sum((mean - r.t) ** 2 for r in last if r.station_id in got))


def test_nowcast_needs_ten_rows_but_no_values(spark, small_dir):
    codes = read_table(spark, small_dir, "condition_codes")
    rows = [{"id": 100 * s + i, "station_id": s, "datetime": NOON + dt.timedelta(hours=i)}
            for s, n in ((1, 9), (2, 12)) for i in range(n)]
    got = N.newest_windows(table_rows(spark, rows), codes).collect()
    assert [(r.station_id, r.last_datetime, len(r.x_end)) for r in got] == [
        (2, NOON + dt.timedelta(hours=11), 10)]


def test_cards_show_the_published_forecast(spark, small_dir, tmp_path):
    path = str(tmp_path / "published")
    cards = forecast_cards_job(spark, small_dir, path).collect()
    lines = {(r.station_id, r.date): r for r in read_published(spark, path).collect()}
    assert len(cards) == len(lines) > 0
    for card in cards:
        line = lines[card.station_id, card.date.isoformat()]
        assert (card.desc, card.temp, card.hum) == (line.desc, line.temp, line.hum)
        assert card.date_text == card.date.strftime("%d-%m-%Y")
