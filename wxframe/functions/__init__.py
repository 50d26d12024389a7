"""Column expressions: every function takes and returns ``Column`` objects.

All of them compile to built-in Spark expressions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from wxframe.functions.features import (
    argmax_index, calendar_parts, cyclical_time, daily_avg_temp, daylight_duration,
    hour_period, max_min_temp_diff, precipitation_situation, temp_apparent_diff,
    wind_components,
)
from wxframe.functions.times import (
    epoch_to_local, epoch_to_utc, format_day_first, parse_iso_date, parse_iso_minute,
    parse_sun_time,
)

__all__ = [
    "argmax_index", "calendar_parts", "cyclical_time", "daily_avg_temp", "daylight_duration",
    "epoch_to_local", "epoch_to_utc", "format_day_first", "hour_period", "max_min_temp_diff",
    "parse_iso_date", "parse_iso_minute", "parse_sun_time", "precipitation_situation",
    "temp_apparent_diff", "wind_components",
]
