"""Row-level derived features of a reading."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of day by local hour: [6,12) Morning, [12,18) Afternoon,
# [18,24) Evening, anything else Night.
PERIODS = ["Afternoon", "Evening", "Morning", "Night"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_period(ts: Column | str) -> Column:
    """Part of day from the hour of a local wall time."""
    h = F.hour(_col(ts))
    return (F.when(h >= 18, "Evening").when(h >= 12, "Afternoon").when(h >= 6, "Morning")
            .otherwise("Night"))


def precipitation_situation(precip: Column | str) -> Column:
    """1 when precipitation is positive, else 0 (missing counts as dry)."""
    return F.when(_col(precip) > 0, 1).otherwise(0).cast("int")


def max_min_temp_diff(max_t: Column | str = "max_temperature",
                      min_t: Column | str = "min_temperature") -> Column:
    return _col(max_t) - _col(min_t)


def temp_apparent_diff(t: Column | str = "temperature",
                       apparent: Column | str = "apparent_temperature") -> Column:
    """Measured minus felt temperature, always in this order."""
    return _col(t) - _col(apparent)


def daily_avg_temp(max_t: Column | str = "max_temperature", min_t: Column | str = "min_temperature",
                   t: Column | str = "temperature") -> Column:
    """Mean of the row's max, min and current temperature (NULL if any is missing)."""
    return (_col(max_t) + _col(min_t) + _col(t)) / 3.0


def daylight_duration(sunrise: Column | str = "sunrise", sunset: Column | str = "sunset") -> Column:
    """Sunset minus sunrise in fractional hours, microseconds included."""
    return F.timestamp_diff("MICROSECOND", _col(sunrise), _col(sunset)) / 3.6e9


def wind_components(direction: Column | str = "wind_direction") -> tuple[Column, Column]:
    """Sine and cosine of a direction given in degrees."""
    rad = F.radians(_col(direction))
    return F.sin(rad), F.cos(rad)


def calendar_parts(ts: Column | str = "datetime") -> dict[str, Column]:
    """Year, month, day of month, weekday (Monday 0 .. Sunday 6) and hour."""
    t = _col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "weekday": F.weekday(t),
        "hour": F.hour(t),
    }


def cyclical_time(ts: Column | str = "datetime") -> dict[str, Column]:
    """Hour of day and month of year as points on the unit circle."""
    t = _col(ts)
    hour_angle = F.hour(t) * (2 * math.pi / 24)
    month_angle = F.month(t) * (2 * math.pi / 12)
    return {
        "hour_sin": F.sin(hour_angle),
        "hour_cos": F.cos(hour_angle),
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
    }


def argmax_index(scores: Column | str) -> Column:
    """0-based position of the largest non-NULL element; the first one wins ties."""
    a = _col(scores)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")
