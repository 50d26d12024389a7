"""Window computations over station time series that stay parallel under skew.

A station's series is ordered by ``(datetime, id)`` and frames count rows,
not time. The obvious plan, ``Window.partitionBy("station_id")``, sends a
whole station to one task; one busy station can hold a third of all rows, so
that task would dominate the job. Instead each series is cut into time
buckets (a month by default) and windows run per ``(station_id, bucket)``:

* **Look-back frames** (lags, 3-row means, 10-row sequences) need the last
  ``k`` rows before a bucket. Those rows are copied into the bucket ("halo")
  before its window runs and dropped afterwards. Rows to copy are found on the
  tail table (at most ``k`` rows per bucket), whose size depends on the number
  of buckets, not on the number of readings.
* **Carried values** (the last present value before a bucket, the next present
  value after it, the number of rows before it, the station's row count) come
  from a per-bucket summary built with a partial aggregate and a window over
  the summary, then joined back on ``(station_id, bucket)``.

Both give exactly what a per-station window gives; ``bucket="all"`` turns the
splitting off, which the tests use as the brute-force reference.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BUCKET = "_bucket"
RN = "_rn"
RN_DESC = "_rn_desc"
HALO = "_halo"
OFFSET = "_offset"
TOTAL = "_total"


def prev_value(c: str) -> str:
    """Column holding the last non-NULL ``c`` before the row's bucket."""
    return f"_prev_{c}"


def next_value(c: str) -> str:
    """Column holding the first non-NULL ``c`` after the row's bucket."""
    return f"_next_{c}"


@dataclass(frozen=True)
class SeriesSpec:
    """Which column keys a series, how it is ordered and how it is bucketed.

    ``bucket`` is 'hour', 'day', 'month' or 'all' (no split). A station that
    reports every second has 2.7 million rows a month, which one task can sort.
    """

    key: str = "station_id"
    order: tuple[str, ...] = ("datetime", "id")
    bucket: str = "month"

    def bucket_expr(self) -> Column:
        t = F.col(self.order[0])
        if self.bucket == "day":
            return F.to_date(t)
        if self.bucket == "hour":
            return F.date_trunc("hour", t).cast("timestamp_ntz")
        if self.bucket == "month":
            return F.trunc(F.to_date(t), "month")
        if self.bucket == "all":
            return F.lit(0)
        raise ValueError(f"unknown bucket unit {self.bucket!r}")

    def within(self) -> WindowSpec:
        return Window.partitionBy(self.key, BUCKET).orderBy(*self.order)

    def within_desc(self) -> WindowSpec:
        return Window.partitionBy(self.key, BUCKET).orderBy(*[F.desc(c) for c in self.order])


DEFAULT_SERIES = SeriesSpec()

Compute = Callable[[DataFrame, WindowSpec, WindowSpec], DataFrame]


def _bucket_summary(base: DataFrame, spec: SeriesSpec, forward: Sequence[str],
                    backward: Sequence[str], offsets: bool, totals: bool) -> DataFrame | None:
    if not (forward or backward or offsets or totals):
        return None
    order_key = F.struct(*spec.order)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in forward:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"_last_{c}"))
    for c in backward:
        aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"_first_{c}"))
    summary = base.groupBy(spec.key, BUCKET).agg(*aggs)
    asc = Window.partitionBy(spec.key).orderBy(BUCKET)
    desc = Window.partitionBy(spec.key).orderBy(F.desc(BUCKET))
    before = asc.rowsBetween(Window.unboundedPreceding, -1)
    after = desc.rowsBetween(Window.unboundedPreceding, -1)
    cols: dict[str, Column] = {}
    for c in forward:
        cols[prev_value(c)] = F.last(f"_last_{c}", ignorenulls=True).over(before)
    for c in backward:
        cols[next_value(c)] = F.last(f"_first_{c}", ignorenulls=True).over(after)
    if offsets:
        cols[OFFSET] = F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long")
    if totals:
        cols[TOTAL] = F.sum("_n").over(Window.partitionBy(spec.key)).cast("long")
    return summary.withColumns(cols).select(spec.key, BUCKET, *cols)


def series_rows(df: DataFrame, *, spec: SeriesSpec = DEFAULT_SERIES, lookback: int = 0,
                carry_forward: Sequence[str] = (), carry_backward: Sequence[str] = (),
                offsets: bool = False, totals: bool = False) -> DataFrame:
    """Rows of each bucket in series order, after copies of the ``lookback`` rows before it.

    The copies are marked by ``HALO``. ``series_apply`` describes the other added columns.
    """
    if lookback and carry_backward:
        raise ValueError("look-ahead carries cannot be combined with look-back halos")
    base = df.withColumn(BUCKET, spec.bucket_expr())
    summary = _bucket_summary(base, spec, carry_forward, carry_backward, offsets, totals)
    w, wd = spec.within(), spec.within_desc()
    frame = base
    if lookback:
        # The last rows of each bucket go into the buckets that reach back to them.
        tail = (base.withColumn(RN_DESC, F.row_number().over(wd))
                .where(F.col(RN_DESC) <= lookback).drop(RN_DESC))
        reach = Window.partitionBy(spec.key).orderBy(*spec.order).rowsBetween(1, lookback)
        halo = (tail
                .withColumn("_targets", F.array_distinct(F.collect_list(BUCKET).over(reach)))
                .withColumn("_targets", F.filter("_targets", lambda b: b != F.col(BUCKET)))
                .withColumn(BUCKET, F.explode("_targets"))
                .drop("_targets"))
        frame = base.withColumn(HALO, F.lit(False)).unionByName(halo.withColumn(HALO, F.lit(True)))
    if summary is not None:
        frame = frame.join(summary, [spec.key, BUCKET], "left")
    own = F.count_if(~F.col(HALO)) if lookback else F.count(F.lit(1))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return frame.withColumn(RN, own.over(running))


def series_apply(df: DataFrame, compute: Compute, *, spec: SeriesSpec = DEFAULT_SERIES,
                 lookback: int = 0, carry_forward: Sequence[str] = (),
                 carry_backward: Sequence[str] = (), offsets: bool = False,
                 totals: bool = False) -> DataFrame:
    """Run ``compute(frame, w, w_desc)`` as if over each whole station series.

    ``w`` / ``w_desc`` are the ascending / descending windows of a bucket.
    ``compute`` may use frames reaching at most ``lookback`` rows back, the
    carried columns ``prev_value(c)`` / ``next_value(c)``, ``OFFSET`` (rows
    before the bucket), ``TOTAL`` (rows of the station) and ``RN`` (1-based
    row number in the bucket). Descending frames (look-ahead) are allowed only
    with ``lookback=0``, since halo rows exist before a bucket, never after.
    """
    frame = series_rows(df, spec=spec, lookback=lookback, carry_forward=carry_forward,
                        carry_backward=carry_backward, offsets=offsets, totals=totals)
    out = compute(frame, spec.within(), spec.within_desc())
    if lookback:
        out = out.where(~F.col(HALO)).drop(HALO)
    out = out.drop(BUCKET, RN)
    added = [c for c in out.columns if c not in df.columns]
    return out.select(*df.columns, *added)
