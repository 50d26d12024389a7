"""Per-station statistics and their attachment back to readings.

Statistics are grouped aggregates, so Spark combines them map-side before the
shuffle and a busy station costs one partial row per task. Joining them back
uses a plain equi-join: adaptive execution broadcasts the statistics while
they are small and splits a skewed station's partition when they are not.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions import hour_period, wind_components


def with_hour_period(df: DataFrame, ts: str = "datetime") -> DataFrame:
    return df.withColumn("hour_period", hour_period(ts))


def period_stats(df: DataFrame, key: str = "station_id") -> DataFrame:
    """Highest humidity, lowest temperature and their midpoint per part of day."""
    return (with_hour_period(df)
            .groupBy(key, "hour_period")
            .agg(F.max("relative_humidity").alias("max_humidity"),
                 F.min("temperature").alias("min_temperature"))
            .withColumn("mean_humidity_temp",
                        (F.col("max_humidity") + F.col("min_temperature")) / 2))


def attach_period_stat(df: DataFrame, stats: DataFrame, key: str = "station_id") -> DataFrame:
    """Each row gets its station's part-of-day midpoint (``df`` has ``hour_period``)."""
    return df.join(stats.select(key, "hour_period", "mean_humidity_temp"),
                   [key, "hour_period"], "left")


def period_summary(features: DataFrame, key: str = "station_id") -> DataFrame:
    """Counts, wet readings, midpoint and warmest strict 3-row mean per part of day.

    ``features`` carries ``hour_period``, ``precipitation_situation`` and
    ``temperature_rolling_mean_3``.
    """
    return (features.groupBy(key, "hour_period")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("precipitation_situation").cast("long").alias("wet_readings"),
                 ((F.max("relative_humidity") + F.min("temperature")) / 2)
                 .alias("mean_humidity_temp"),
                 F.max("temperature_rolling_mean_3").alias("warmest_mean_3")))


def mean_impute_wind(df: DataFrame, key: str = "station_id") -> DataFrame:
    """Wind sine/cosine; missing ones take the station's mean of present values."""
    s, c = wind_components("wind_direction")
    base = df.withColumns({"wind_direction_sin": s, "wind_direction_cos": c})
    means = base.groupBy(key).agg(F.avg("wind_direction_sin").alias("_mean_sin"),
                                  F.avg("wind_direction_cos").alias("_mean_cos"))
    return (base.join(means, key, "left")
            .withColumns({
                "wind_direction_sin": F.coalesce("wind_direction_sin", "_mean_sin"),
                "wind_direction_cos": F.coalesce("wind_direction_cos", "_mean_cos")})
            .drop("_mean_sin", "_mean_cos"))


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as a partial aggregate.

    ``max_by`` over a struct is combined map-side, so no task ever holds all
    rows of one key; a ``row_number`` window would.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def latest_of_each(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """What ``latest_per_key`` gives, for keys with many rows each, such as stations.

    The greatest ``order`` per key is found on these columns alone and broadcast, so
    tasks sort narrow rows and pick whole ones only among the few that match.
    """
    names = [key, *order]
    newest = latest_per_key(df.select(*names), key, order).toDF(*[f"_{c}" for c in names])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names])
    return latest_per_key(df.join(F.broadcast(newest), same, "left_semi"), key, order)


def first_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` per key, as a partial aggregate."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def count_at(df: DataFrame, probes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` per probe key, 0 when none (repeats counted each time)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_rows"))
    return (probes.select(*keys).distinct()
            .join(counts, keys, "left")
            .withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)).cast("long")))
