"""Table maintenance rules: keyed updates, inserts, dedup, appends, checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from wxframe.sources.tables import scan_readings

T0 = dt.datetime(2024, 1, 1, 6)


def test_loads_are_repeatable(spark, small_dir):
    from wxframe.plans.ingest import archive_load, current_load
    from wxframe.sources.tables import read_table

    readings = scan_readings(spark, small_dir)
    responses = read_table(spark, small_dir, "archive_responses")
    first = archive_load(responses, readings)
    n = first.count()
    assert n > 0 and first.select("id").distinct().count() == n
    assert archive_load(responses, readings.unionByName(first)).count() == 0
    assert sorted(r.id for r in archive_load(responses, readings).collect()) == sorted(
        r.id for r in first.collect())

    polls = read_table(spark, small_dir, "primary_polls")
    polls_b = read_table(spark, small_dir, "precip_polls")
    stations = read_table(spark, small_dir, "stations")
    inserted = current_load(polls, polls_b, stations, readings)
    assert inserted.count() > 0
    assert current_load(polls, polls_b, stations, readings.unionByName(inserted)).count() == 0
