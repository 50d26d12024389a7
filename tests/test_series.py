"""The bucketed series windows equal plain per-station windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import norm
from wxframe.operators import windows as W
from wxframe.operators.aggregates import latest_of_each
from wxframe.operators.series import SeriesSpec
from wxframe.sources.tables import scan_readings

WHOLE = SeriesSpec(bucket="all")
BUCKETED = [SeriesSpec(bucket="day"), SeriesSpec(bucket="hour"), SeriesSpec(bucket="month")]
EXAMPLE = [10.0, 12.0, None, 15.0, 0.0, 0.0, 3.0, None]


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def example_series(spark, hours_apart=5):
    start = dt.datetime(2024, 1, 1)
    data = [(1, i, start + dt.timedelta(hours=hours_apart * i), v) for i, v in enumerate(EXAMPLE)]
    return spark.createDataFrame(data, "station_id long, id long, datetime timestamp_ntz, "
                                       "temperature double")


@pytest.mark.parametrize("spec", BUCKETED + [WHOLE], ids=lambda s: s.bucket)
def test_example_series(spark, spec):
    df = example_series(spark)
    strict = W.rolling_mean(df, ["temperature"], True, spec).withColumnRenamed(
        "temperature_rolling_mean_3", "strict")
    both = W.rolling_mean(strict, ["temperature"], False, spec)
    out = W.backward_fill(W.pct_change(both, ["temperature"], spec).withColumn(
        "filled", F.col("temperature")), ["filled"], spec)
    got = {r["id"]: r for r in out.collect()}
    assert [got[i]["strict"] for i in range(8)] == [None] * 5 + [5.0, 1.0, None]
    assert [got[i]["temperature_rolling_mean_3"] for i in range(8)] == [
        10, 11, 11, 13.5, 7.5, 5, 1, 1.5]
    change = [got[i]["temperature_pct_change"] for i in range(8)]
    assert change[0] is None and change[5] is None and change[6] is None
    assert [round(change[i], 9) for i in (1, 2, 3, 4, 7)] == [0.2, 0, 0.25, -1, 0]
    assert [got[i]["filled"] for i in range(8)] == [10, 12, 15, 15, 0, 0, 3, None]


@pytest.mark.parametrize("spec", BUCKETED, ids=lambda s: s.bucket)
def test_features_match_whole_series(spark, small_dir, spec):
    r = scan_readings(spark, small_dir).select("id", "station_id", "datetime", "temperature",
                                               "relative_humidity", "pressure")
    measures = ["temperature", "relative_humidity", "pressure"]
    for op in (lambda d, s: W.lag_features(d, measures, s),
               lambda d, s: W.rolling_mean(d, measures, True, s),
               lambda d, s: W.pct_change(d, measures, s),
               lambda d, s: W.backward_fill(d, measures, s),
               lambda d, s: W.with_position(d, s),
               lambda d, s: W.chronological_split(d, spec=s)):
        assert rows(op(r, spec)) == rows(op(r, WHOLE))


def test_sequence_windows_match_whole_series(spark, small_dir):
    r = scan_readings(spark, small_dir).select("id", "station_id", "datetime", "temperature",
                                               "pressure")
    feats = ["temperature", "pressure"]
    a = W.sequence_windows(r, feats, "temperature", spec=SeriesSpec(bucket="hour"))
    b = W.sequence_windows(r, feats, "temperature", spec=WHOLE)
    assert rows(a) == rows(b)


def test_hot_station_spreads_over_buckets(spark):
    """One station with readings every few minutes across many days."""
    start = dt.datetime(2024, 3, 1)
    data = [(7, i, start + dt.timedelta(minutes=7 * i), float(i % 13) if i % 5 else None)
            for i in range(3000)]
    df = spark.createDataFrame(data, "station_id long, id long, datetime timestamp_ntz, "
                                     "temperature double")
    for op in (lambda d, s: W.lag_features(d, ["temperature"], s),
               lambda d, s: W.pct_change(d, ["temperature"], s),
               lambda d, s: W.backward_fill(d, ["temperature"], s),
               lambda d, s: W.sequence_windows(d, ["temperature"], "temperature", spec=s)):
        assert sorted(map(str, op(df, SeriesSpec(bucket="hour")).collect())) == \
            sorted(map(str, op(df, WHOLE).collect()))


def test_split_and_sequence_sizes(spark):
    """90 rows give 62 train rows; parts of 10, 11 and 17 rows give 0, 1, 7 samples."""
    start = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, i, start + dt.timedelta(hours=i), float(i)) for i in range(90)],
                               "station_id long, id long, datetime timestamp_ntz, temperature double")
    counts = {r["split"]: r["count"] for r in W.chronological_split(df).groupBy("split").count()
              .collect()}
    assert counts == {"train": 62, "test": 28}
    for n, expected in ((10, 0), (11, 1), (17, 7)):
        part = df.where(F.col("id") < n)
        samples = W.sequence_windows(part, ["temperature"], "temperature", share=1.0)
        assert samples.count() == expected


def test_late_arrivals_independent_of_id_ranges(spark, small_dir):
    r = scan_readings(spark, small_dir)
    a = W.late_arrivals(r, id_bucket_width=7)
    b = W.late_arrivals(r, id_bucket_width=1 << 40)
    assert rows(a) == rows(b)
    assert a.count() > 0


def test_building_a_plan_starts_no_job(spark):
    df = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), 1.0)],
                               "station_id long, id long, datetime timestamp_ntz, temperature double")
    sc = spark.sparkContext
    sc.setJobGroup("plan-only", "series plans")
    W.pct_change(W.lag_features(df, ["temperature"]), ["temperature"])
    assert not sc.statusTracker().getJobIdsForGroup("plan-only")
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("union_partitioning", ["true", "false"])
def test_chained_windows_whatever_the_union_setting(spark, union_partitioning):
    start = dt.datetime(2024, 1, 30)
    data = [(s, i, start + dt.timedelta(hours=7 * i), float(i % 11) if i % 4 else None)
            for s in (1, 2) for i in range(60)]
    df = spark.createDataFrame(data, "station_id long, id long, datetime timestamp_ntz, "
                                     "temperature double")
    before = spark.conf.get("spark.sql.unionOutputPartitioning")
    spark.conf.set("spark.sql.unionOutputPartitioning", union_partitioning)
    try:
        def chain(spec):
            out = W.lag_features(df, ["temperature"], spec)
            out = W.rolling_mean(out, ["temperature"], True, spec)
            return rows(W.pct_change(out, ["temperature"], spec))
        got = chain(SeriesSpec(bucket="day"))
        assert len(got) == len(data) and got == chain(SeriesSpec()) == chain(WHOLE)
    finally:
        spark.conf.set("spark.sql.unionOutputPartitioning", before)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from wxframe.plans.features import window_features
    r = scan_readings(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = rows(window_features(r.repartition(2)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert few == rows(window_features(r.repartition(11)))


def test_stations_do_not_affect_each_other(spark, small_dir):
    from wxframe.plans.features import window_features
    r = scan_readings(spark, small_dir)
    station = r.select("station_id").first()[0]
    alone = window_features(r.where(F.col("station_id") == station))
    together = window_features(r).where(F.col("station_id") == station)
    assert rows(alone) == rows(together)


def test_newest_row_of_each_station_is_whole(spark):
    rows = [(1, 5, 7, "old"), (1, 6, 8, "tie"), (1, 6, 9, "newest"), (2, None, 1, "no time"),
            (None, 3, 2, "no station"), (3, 4, 4, "twice"), (3, 4, 4, "twice")]
    table = spark.createDataFrame(rows, "station_id long, datetime long, id long, note string")
    newest = latest_of_each(table, "station_id", ["datetime", "id"])
    assert newest.columns == table.columns
    assert {(r.station_id, r.note) for r in newest.collect()} == {
        (1, "newest"), (2, "no time"), (None, "no station"), (3, "twice")}
    assert newest.count() == 4
