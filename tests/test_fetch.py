"""Fetching runs on executors with an injected client (a fake one here)."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

from wxframe.sources import fetch
from wxframe.sources.fetch import CALL_FAILED, fetch_again, fetch_archive, fetch_current
from wxframe.sources.requests import archive_requests, current_requests
from wxframe.sources.tables import read_table


def fake_archive(req):
    # Made-up response for the test: one hourly value per request.
    return 200, json.dumps({"hourly": {"time": [str(req["chunk_start"])],
                                       "temperature_2m": [1.0]}})


def fake_current(req):
    # Made-up response for the test: provider A answers, provider B fails.
    return (200, json.dumps({"dt": 1719878400})) if req["provider"] == "A" else (503, "")


def test_fetch_archive_one_response_per_request(spark, small_dir):
    stations = read_table(spark, small_dir, "stations")
    reqs = archive_requests(stations, dt.date(2024, 1, 1), dt.date(2024, 1, 20), 7)
    out = fetch_archive(reqs, fake_archive, parallelism=3)
    assert out.count() == reqs.count()
    assert out.select("request_id").distinct().count() == reqs.count()
    assert {r.http_status for r in out.collect()} == {200}


def test_fetch_current_keeps_the_shared_poll_id(spark, small_dir):
    stations = read_table(spark, small_dir, "stations")
    reqs = current_requests(stations, dt.datetime(2024, 12, 31, 12))
    out = fetch_current(reqs, fake_current).collect()
    by_station = {}
    for r in out:
        by_station.setdefault(r.station_id, set()).add(r.poll_id)
    assert all(len(ids) == 1 for ids in by_station.values())
    assert {(r.provider, r.http_status) for r in out} == {("A", 200), ("B", 503)}


def flaky(req):
    # Made-up provider: some calls break off, some replies are errors or no JSON.
    n = req["request_id"]
    if n == 3 or (n == 5 and req["attempt"] == 1):
        raise TimeoutError("no answer")
    return (500 if n == 7 else 200), ("{" if n == 9 else "{}")


def test_failed_calls_cost_one_reply_each(spark):
    requests = spark.range(1000).withColumnRenamed("id", "request_id").repartition(3)
    got = {r.request_id: (r.attempts, r.http_status, r.body)
           for r in fetch_again(requests, flaky, wait_seconds=0).collect()}
    assert got.pop(3) == (2, CALL_FAILED, "TimeoutError: no answer")
    assert got.pop(5) == (2, 200, "{}")
    assert got.pop(7) == (2, 500, "{}") and got.pop(9) == (2, 200, "{")
    assert len(got) == 996 and set(got.values()) == {(1, 200, "{}")}


def test_retries_wait(spark, monkeypatch):
    waits = []
    monkeypatch.setattr(fetch, "time", SimpleNamespace(sleep=waits.append))
    requests = spark.createDataFrame([(3,), (4,)], "request_id long")
    assert fetch_again(requests, flaky).count() == 2
    assert fetch_again(requests.where("request_id = 4"), flaky).count() == 1
    assert waits == [300]


def test_refetching_holds_few_requests_at_once(spark, monkeypatch):
    requests = spark.range(250, numPartitions=1).withColumnRenamed("id", "request_id")
    frame, original = type(requests), type(requests).mapInPandas

    def checked(self, run, schema):
        def small(batches):
            for pdf in batches:
                assert len(pdf) <= 100
                yield pdf
        return original(self, lambda batches: run(small(batches)), schema)

    monkeypatch.setattr(frame, "mapInPandas", checked)
    before = spark.conf.get(fetch.BATCH_SETTING)
    # Made-up replies for the test.
    assert fetch_again(requests, lambda r: (200, "{}"), wait_seconds=0).count() == 250
    assert spark.conf.get(fetch.BATCH_SETTING) == before
