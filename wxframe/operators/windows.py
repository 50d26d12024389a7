"""Per-station series features: lags, rolling means, percent change, fills,
ordering, chronological splits and sequence samples.

All of them run on ``series_apply`` so a station with very many readings is
spread over many tasks, and all give the per-station-window result exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.operators.series import (
    DEFAULT_SERIES, OFFSET, RN, TOTAL, SeriesSpec, next_value, prev_value, series_apply,
)

# Output prefix of each measure used by the lag / rolling / change features.
FEATURE_PREFIX = {
    "temperature": "temperature",
    "relative_humidity": "humidity",
    "apparent_temperature": "apparent",
    "precipitation": "precipitation",
    "pressure": "pressure",
    "wind_speed": "wind_speed",
}
LAG_MEASURES = ["temperature", "relative_humidity", "apparent_temperature", "precipitation",
                "pressure", "wind_speed"]
ROLLING_MEASURES = ["temperature", "relative_humidity", "apparent_temperature", "pressure",
                    "wind_speed"]
CHANGE_MEASURES = ["temperature", "relative_humidity", "pressure"]

TRAIN_SHARE = 0.7
BUCKET_ID = "_id_bucket"


def lag_name(c: str) -> str:
    return f"{FEATURE_PREFIX[c]}_lag_1"


def rolling_name(c: str) -> str:
    return f"{FEATURE_PREFIX[c]}_rolling_mean_3"


def change_name(c: str) -> str:
    return f"{FEATURE_PREFIX[c]}_pct_change"


def lag_columns(measures: Mapping[str, str]):
    """Compute step: ``{output: measure}`` gets the previous row's value."""
    def compute(frame, w, _wd):
        return frame.withColumns({out: F.lag(c).over(w) for out, c in measures.items()})
    return compute


def rolling_columns(measures: Mapping[str, str], strict: bool):
    """Compute step: mean over this and the two previous rows.

    ``strict`` gives NULL unless all three values are present; otherwise the
    mean of whichever are present (NULL if none).
    """
    def compute(frame, w, _wd):
        w3 = w.rowsBetween(-2, 0)
        cols = {}
        for out, c in measures.items():
            mean = F.avg(c).over(w3)
            cols[out] = F.when(F.count(c).over(w3) == 3, mean) if strict else mean
        return frame.withColumns(cols)
    return compute


def change_columns(measures: Mapping[str, str]):
    """Compute step: ``f / lag(f) - 1`` with ``f`` the last present value so far.

    Needs ``carry_forward`` of the measures and ``lookback >= 1``. A previous
    ``f`` of 0 or none gives NULL, never an infinity.
    """
    def compute(frame, w, _wd):
        running = w.rowsBetween(Window.unboundedPreceding, 0)
        filled = {f"_f_{c}": F.coalesce(F.last(c, ignorenulls=True).over(running),
                                        F.col(prev_value(c)))
                  for c in set(measures.values())}
        frame = frame.withColumns(filled)
        frame = frame.withColumns({
            out: F.try_divide(F.col(f"_f_{c}"), F.lag(f"_f_{c}").over(w)) - 1
            for out, c in measures.items()})
        return frame.drop(*filled)
    return compute


def window_of_rows(value, w, first: int, last: int):
    """Array of ``value`` over the rows ``first`` .. ``last`` away (negative:
    before), oldest first. ``value`` must never be NULL (wrap scalars in an
    array), since ``collect_list`` skips NULLs."""
    return F.collect_list(value).over(w.rowsBetween(first, last))


def combine(*steps):
    """Chain compute steps that share the same windows."""
    def compute(frame, w, wd):
        for step in steps:
            frame = step(frame, w, wd)
        return frame
    return compute


def lag_features(df: DataFrame, measures: Sequence[str] = LAG_MEASURES,
                 spec: SeriesSpec = DEFAULT_SERIES) -> DataFrame:
    """Previous row's value of each measure (NULL on a station's first row)."""
    return series_apply(df, lag_columns({lag_name(c): c for c in measures}), spec=spec, lookback=1)


def rolling_mean(df: DataFrame, measures: Sequence[str] = ROLLING_MEASURES, strict: bool = True,
                 spec: SeriesSpec = DEFAULT_SERIES) -> DataFrame:
    """Three-row moving mean of each measure, strict or partial."""
    return series_apply(df, rolling_columns({rolling_name(c): c for c in measures}, strict),
                        spec=spec, lookback=2)


def pct_change(df: DataFrame, measures: Sequence[str] = CHANGE_MEASURES,
               spec: SeriesSpec = DEFAULT_SERIES) -> DataFrame:
    """Fractional change from the previous row, carrying the last value over gaps."""
    out = series_apply(df, change_columns({change_name(c): c for c in measures}), spec=spec,
                       lookback=1, carry_forward=list(measures))
    return out.drop(*[prev_value(c) for c in measures])


def backward_fill(df: DataFrame, measures: Sequence[str],
                  spec: SeriesSpec = DEFAULT_SERIES) -> DataFrame:
    """Fill each NULL from the nearest following present value of the station.

    Uses the descending running frame, which is linear; the ascending
    ``first`` over ``(current, unbounded following)`` would be quadratic.
    """
    def compute(frame, _w, wd):
        ahead = wd.rowsBetween(Window.unboundedPreceding, 0)
        return frame.withColumns({
            c: F.coalesce(F.last(c, ignorenulls=True).over(ahead), F.col(next_value(c)))
            for c in measures})
    return series_apply(df, compute, spec=spec, carry_backward=list(measures)).drop(
        *[next_value(c) for c in measures])


def with_position(df: DataFrame, spec: SeriesSpec = DEFAULT_SERIES, name: str = "seq") -> DataFrame:
    """1-based position of each row in its station's series."""
    def compute(frame, _w, _wd):
        return frame.withColumn(name, (F.col(OFFSET) + F.col(RN)).cast("long"))
    return series_apply(df, compute, spec=spec, offsets=True).drop(OFFSET)


def _split_columns(frame: DataFrame, share: float) -> DataFrame:
    seq = F.col(OFFSET) + F.col(RN)
    n_train = F.floor(F.col(TOTAL) * F.lit(float(share)))
    return frame.withColumns({
        "_seq": seq,
        "_n_train": n_train,
        "split": F.when(seq <= n_train, "train").otherwise("test"),
    })


def chronological_split(df: DataFrame, share: float = TRAIN_SHARE,
                        spec: SeriesSpec = DEFAULT_SERIES) -> DataFrame:
    """First ``floor(n * share)`` rows of each station train, the rest test.

    ``share`` stays a binary double: 90 rows give 62 train rows, as
    ``floor(90 * 0.7)`` does in floating point.
    """
    def compute(frame, _w, _wd):
        return _split_columns(frame, share)
    return series_apply(df, compute, spec=spec, offsets=True, totals=True).drop(
        OFFSET, TOTAL, "_seq", "_n_train")


def sequence_windows(df: DataFrame, features: Sequence[str], target: str, size: int = 10,
                     share: float = TRAIN_SHARE, spec: SeriesSpec = DEFAULT_SERIES) -> DataFrame:
    """Samples of ``size`` consecutive rows and the next row's target.

    Windows never cross the train/test boundary: within each station and
    split, rows ``i .. i+size-1`` are the input and row ``i+size`` the target,
    so a part of ``m`` rows gives ``max(m - size, 0)`` samples. ``x`` holds one
    array of feature values per row, oldest first; NULLs stay NULL.
    """
    def compute(frame, w, _wd):
        frame = _split_columns(frame, share)
        pos = F.when(F.col("split") == "train", F.col("_seq")).otherwise(
            F.col("_seq") - F.col("_n_train"))
        f = F.array(*[F.col(c).cast("double") for c in features])
        return frame.withColumns({"_pos": pos, "x": window_of_rows(f, w, -size, -1)})
    out = series_apply(df, compute, spec=spec, lookback=size, offsets=True, totals=True)
    return (out.where(F.col("_pos") > size)
            .select(spec.key, "split", *spec.order, "x", F.col(target).alias("y")))


def late_arrivals(df: DataFrame, key: str = "station_id", time: str = "datetime",
                  load_order: str = "id", id_bucket_width: int = 1 << 16) -> DataFrame:
    """Rows whose time is older than the newest time among earlier-loaded rows.

    Load order is ``id`` order. The running maximum is computed per
    ``(station, id range)`` and the maximum of all earlier ranges is carried in
    from a per-range summary, so no task holds a whole station.
    """
    b = F.floor(F.col(load_order) / F.lit(id_bucket_width))
    base = df.select(key, time, load_order).withColumn(BUCKET_ID, b)
    summary = base.groupBy(key, BUCKET_ID).agg(F.max(time).alias("_range_max"))
    before = Window.partitionBy(key).orderBy(BUCKET_ID).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, BUCKET_ID,
                           F.max("_range_max").over(before).alias("_carry_max"))
    within = (Window.partitionBy(key, BUCKET_ID).orderBy(load_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    newest = F.greatest(F.max(time).over(within), F.col("_carry_max"))
    return (base.join(carry, [key, BUCKET_ID], "left")
            .withColumn("newest_before", newest)
            .where(F.col(time) < F.col("newest_before"))
            .select(load_order, key, time, "newest_before"))



