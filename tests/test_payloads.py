"""Payload parsing and quarantine on small hand-made responses.

All bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from wxframe.sources import payloads as P
from wxframe.sources.tables import (
    ARCHIVE_RESPONSES_SCHEMA, PRECIP_POLLS_SCHEMA, PRIMARY_POLLS_SCHEMA, read_table,
)

HOURLY_NAMES = list(P.HOURLY_FIELDS)
DAILY_NAMES = list(P.DAILY_FIELDS)


def archive_body(times, short_field=None, daily_times=("2024-07-01",)):
    hourly = {n: [1.0] * len(times) for n in HOURLY_NAMES}
    hourly["time"] = list(times)
    hourly["weathercode"] = [3] * len(times)
    hourly["temperature_2m"] = [None] + [20.5] * (len(times) - 1)
    if short_field:
        hourly[short_field] = hourly[short_field][:-1]
    daily = {n: [2.0] * len(daily_times) for n in DAILY_NAMES}
    daily["time"] = list(daily_times)
    daily["sunrise"] = ["2024-07-01T05:36"] * len(daily_times)
    daily["sunset"] = ["bad"] * len(daily_times)
    return json.dumps({"hourly": hourly, "daily": daily})


def responses(spark, rows):
    at = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)
    data = [(rid, 11, at, dt.date(2024, 7, 1), dt.date(2024, 7, 1), "UTC", status, body)
            for rid, status, body in rows]
    return spark.createDataFrame(data, ARCHIVE_RESPONSES_SCHEMA)


def test_archive_positions_and_reasons(spark):
    good = archive_body(["2024-07-01", "2024-07-01T01:00", "2024-07-01T25:00", "2024-13-01T02:00"])
    short = archive_body(["2024-07-01T00:00", "2024-07-01T01:00"], short_field="rain")
    df = responses(spark, [(1, 200, good), (1, 200, good), (2, 200, short),
                           (3, 500, '{"error": true}'), (4, 200, '{"hourly": {"time": ["20')])
    hourly = {(r.request_id, r.position): r for r in P.parse_archive_hourly(df).collect()}
    assert sorted(hourly) == [(1, 0), (1, 1), (2, 0)]
    assert hourly[(1, 0)].datetime == dt.datetime(2024, 7, 1, 0, 0)
    assert hourly[(1, 0)].temperature is None and hourly[(1, 1)].temperature == 20.5
    assert hourly[(1, 1)].weather_code == 3
    rejected = {(r.record_id, r.object, r.position): r.reason
                for r in P.quarantine(df, spark.createDataFrame([], PRIMARY_POLLS_SCHEMA))
                .collect()}
    assert rejected == {
        (1, "hourly", 2): "bad_timestamp", (1, "hourly", 3): "bad_timestamp",
        (2, "hourly", 1): "short_array",
        (3, "response", None): "http_error", (4, "response", None): "bad_json",
    }
    daily = P.parse_archive_daily(df).collect()
    assert {(r.request_id, r.position) for r in daily} == {(1, 0), (2, 0)}
    assert all(r.sunrise == dt.datetime(2024, 7, 1, 5, 36) and r.sunset is None for r in daily)


def test_provider_b_defaults(spark):
    at = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([
        (1, 5, at, "{}"),
        (2, 5, at, '{"current": {"snow_mm": null}}'),
        (3, 5, at, '{"current": {"precip_mm": 1.5, "snow_mm": 2}}'),
        (4, 5, at, '{"current": '),
    ], PRECIP_POLLS_SCHEMA)
    got = {r.poll_id: (r.rain, r.snow) for r in P.precip_fields(df).collect()}
    assert got == {1: (None, 0.0), 2: (None, 0.0), 3: (1.5, 2.0), 4: (None, None)}


def test_current_first_weather_entry(spark):
    at = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)
    body = {"dt": 1719878400, "sys": {"sunrise": 1719810000, "sunset": 1719860000},
            "main": {"temp": 21.0, "humidity": 40},
            "weather": [{"id": 500, "description": "Light Rain "}, {"id": 800}]}
    empty = dict(body, weather=[])
    no_time = {k: v for k, v in body.items() if k != "dt"}
    df = spark.createDataFrame([
        (1, 5, at, 200, json.dumps(body)), (2, 5, at, 200, json.dumps(empty)),
        (3, 5, at, 200, json.dumps(no_time)), (4, 5, at, 404, json.dumps(body)),
    ], PRIMARY_POLLS_SCHEMA)
    got = {r.poll_id: r for r in P.parse_current(df).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[3].obs_utc is None and got[3].temperature == 21.0
    assert got[1].weather_code == 500 and got[1].description == "Light Rain "
    assert got[1].relative_humidity == 40.0
    assert got[2].weather_code is None and got[2].description is None
    reasons = {r.record_id: r.reason for r in P.quarantine_polls(df).collect()}
    assert reasons == {3: "bad_timestamp", 4: "http_error"}


def test_code_outside_the_integer_range_is_missing(spark):
    body = archive_body(["2024-07-01T00:00"]).replace('"weathercode": [3]', '"weathercode": [99999999999]')
    df = responses(spark, [(1, 200, body.replace('"weathercode": [2.0]', '"weathercode": [-99999999999]'))])
    (hour,), (day,) = P.parse_archive_hourly(df).collect(), P.parse_archive_daily(df).collect()
    assert hour.weather_code is None and hour.pressure == 1.0
    assert day.weather_code is None and day.max_temperature == 2.0


def test_one_pass_gives_the_rows_of_both_parsers(spark, odd_dir):
    df = read_table(spark, odd_dir, "archive_responses")
    positions = P.archive_positions(df)
    rows = P.accepted_rows(positions).distinct()
    for kind, parse, columns in (("hourly", P.parse_archive_hourly, P.HOURLY_COLUMNS),
                                 ("daily", P.parse_archive_daily, P.DAILY_COLUMNS)):
        keys = ["request_id", "station_id", "position", "datetime", *columns]
        got, want = rows.where(F.col("data_type") == kind).select(keys), parse(df).select(keys)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
