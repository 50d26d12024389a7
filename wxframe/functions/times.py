"""Parsing and conversion of the time formats the providers deliver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2})?$"
_ISO_MINUTE_STRICT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked(s: Column, pattern: str, type_name: str) -> Column:
    # The pattern fixes the accepted shape; try_cast then rejects impossible
    # calendar values (month 13, hour 25, 30 February) as NULL.
    return F.when(s.rlike(pattern), s.try_cast(type_name))


def parse_iso_minute(s: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM' as local wall time; a bare 'YYYY-MM-DD' is midnight.

    Anything else, impossible dates and hours included, gives NULL.
    """
    return _checked(_col(s), _ISO_MINUTE, "timestamp_ntz")


def parse_sun_time(s: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM' sunrise/sunset text as wall time, value unchanged."""
    return _checked(_col(s), _ISO_MINUTE_STRICT, "timestamp_ntz")


def parse_iso_date(s: Column | str) -> Column:
    """'YYYY-MM-DD' of a real calendar date, else NULL."""
    return _checked(_col(s), _ISO_DATE, "date")


# The seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_to_utc(seconds: Column | str) -> Column:
    """Unix seconds as a UTC instant (``timestamp``); outside years 1 to 9999 NULL."""
    value = _col(seconds).cast("long")
    return F.timestamp_seconds(F.when(value.between(FIRST_SECOND, LAST_SECOND), value))


def epoch_to_local(seconds: Column | str, tz: Column | str) -> Column:
    """Unix seconds as wall time in a named zone (daylight saving included).

    The UTC wall time is built without the session time zone, then shifted
    with the zone's rules. A NULL zone or NULL seconds give NULL.
    """
    utc_wall = F.timestamp_add("SECOND", F.when(
        _col(seconds).cast("long").between(FIRST_SECOND, LAST_SECOND), _col(seconds).cast("long")),
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), _col(tz), utc_wall)


def format_day_first(d: Column | str) -> Column:
    """A date as zero-padded 'DD-MM-YYYY' text for display."""
    return F.date_format(_col(d), "dd-MM-yyyy")
