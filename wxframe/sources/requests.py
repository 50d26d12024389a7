"""Request tables: what to fetch from the archive and current-conditions APIs.

Requests are data: one row per station and date chunk (archive) or per
station and provider (one polling round). A fetch step on executors can
consume them; the jobs here never call the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROVIDERS = ["A", "B"]


def archive_requests(stations: DataFrame, start: dt.date, end: dt.date, chunk_days: int = 7,
                     include_inactive: bool = False) -> DataFrame:
    """One request per station and date chunk over ``[start, end]``.

    Chunks start at ``start``, ``start + k``, ... and the last one ends at
    ``end``. Only active stations unless ``include_inactive``; a NULL flag
    counts as inactive.
    """
    if chunk_days < 1:
        raise ValueError("chunk_days must be positive")
    chosen = stations if include_inactive else stations.where(F.col("active") == F.lit(True))
    if start > end:
        return chosen.select(
            "station_id", F.lit(None).cast("date").alias("chunk_start"),
            F.lit(None).cast("date").alias("chunk_end"), "latitude", "longitude",
            "timezone").where(F.lit(False))
    starts = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {chunk_days} DAYS"))
    return (chosen.select("station_id", "latitude", "longitude", "timezone",
                          F.explode(starts).alias("chunk_start"))
            .withColumn("chunk_end", F.least(F.date_add("chunk_start", chunk_days - 1),
                                             F.lit(end)))
            .select("station_id", "chunk_start", "chunk_end", "latitude", "longitude",
                    "timezone"))


def current_requests(stations: DataFrame, round_at: dt.datetime) -> DataFrame:
    """One request per active station and provider for one polling round.

    Both providers of a station share a poll id derived from the station and
    the round time, so replies can be paired later and a replayed round gets
    the same ids.
    """
    round_lit = F.lit(round_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (stations.where(F.col("active") == F.lit(True))
            .select("station_id", "latitude", "longitude",
                    F.xxhash64("station_id", round_lit).alias("poll_id"),
                    F.explode(F.array(*[F.lit(p) for p in PROVIDERS])).alias("provider"))
            .select("station_id", "provider", "poll_id", "latitude", "longitude"))
