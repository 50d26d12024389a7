"""Models fitted from sums over tasks equal fits on stored samples."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from wxframe.plans import models as M

COLUMNS = ["a", "b", "c", "y"]


def _samples(batches):
    for batch in batches:
        values = [batch[c].to_numpy() for c in COLUMNS]
        yield np.column_stack(values[:-1]), values[-1]


def test_windows_slide_over_rows_stored_once(spark):
    start = dt.datetime(2024, 1, 28)
    rows = [(s * 100 + i, s, start + dt.timedelta(hours=7 * i), None if i % 5 == 0 else float(i), 3)
            for s in (1, 2) for i in range(30)]
    readings = spark.createDataFrame(rows, "id long, station_id long, datetime timestamp_ntz, "
                                           "temperature double, weather_code int")
    other = ["relative_humidity", "apparent_temperature", "precipitation", "pressure", "wind_speed",
             "wind_direction"]
    readings = readings.withColumns({c: F.col("temperature") + i for i, c in enumerate(other)})
    codes = spark.createDataFrame([(3, "model", "Overcast")], "code int, variant string, label string")
    stored = M.series_inputs(readings, codes)
    # Each month but the first starts with ten repeated rows per station.
    assert stored.count() == 60 + 2 * 10
    raw = M.sequence_samples(readings, codes).where(F.col("seq") > M.WINDOW)
    scaler = M.fit_row_scaler(raw)
    expected = {r.id: r.x for r in raw.crossJoin(scaler).select(
        "id", M.scaled_window("x_prev").alias("x")).collect()}
    bounds = np.array(scaler.select("f_mean", "f_min", "f_span").first())
    got = {}
    for batch, x in M.sliding_windows(stored.toArrow().to_batches(max_chunksize=7), bounds):
        got |= {i: w for i, seq, w in zip(batch["id"].to_pylist(), batch["seq"].to_pylist(), x)
                if seq > M.WINDOW}
    assert len(got) == 40 and got.keys() == expected.keys()
    for i, w in got.items():
        assert np.allclose(w, expected[i], atol=1e-12)
