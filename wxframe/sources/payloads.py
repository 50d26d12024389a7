"""Parsers for raw provider responses: archive arrays and current conditions.

Each body is parsed once into a VARIANT (``try_parse_json``); a NULL variant
means the text is not JSON. Fields are then read with ``try_variant_get``,
so one field of the wrong type gives NULL without losing the record. All of
it is built-in expressions: no Python runs per record.

Archive responses carry ``hourly`` and ``daily`` objects of parallel arrays
aligned by position. A position becomes a row when its time parses and every
array of the object is longer than the position; otherwise the position is
rejected with a reason, and the rest of the response is kept.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.functions import epoch_to_utc, parse_iso_date, parse_iso_minute, parse_sun_time

# Archive hourly fields: provider name -> column name (None: not stored).
HOURLY_FIELDS = {
    "time": None,
    "temperature_2m": "temperature",
    "relative_humidity_2m": "relative_humidity",
    "apparent_temperature": "apparent_temperature",
    "precipitation": "precipitation",
    "rain": None,
    "snowfall": "snowfall",
    "surface_pressure": "pressure",
    "windspeed_10m": "wind_speed",
    "winddirection_10m": "wind_direction",
    "weathercode": "weather_code",
}

# Archive daily fields: provider name -> column name (None: not stored).
# apparent_temperature_max is stored as mean_apparent_temp, as the table
# has always held the daily maximum under that name.
DAILY_FIELDS = {
    "time": None,
    "weathercode": "weather_code",
    "temperature_2m_max": "max_temperature",
    "temperature_2m_min": "min_temperature",
    "apparent_temperature_max": "mean_apparent_temp",
    "apparent_temperature_min": None,
    "precipitation_sum": "precipitation_sum",
    "snowfall_sum": "snowfall_sum",
    "windspeed_10m_max": "max_wind_speed",
    "winddirection_10m_dominant": "dominant_wind_dir",
    "sunrise": "sunrise",
    "sunset": "sunset",
}
_STRING_FIELDS = {"time", "sunrise", "sunset"}

# Current conditions, provider A: JSON path -> (column, type).
CURRENT_FIELDS = {
    "$.main.temp": ("temperature", "double"),
    "$.main.feels_like": ("apparent_temperature", "double"),
    "$.main.humidity": ("relative_humidity", "double"),
    "$.main.pressure": ("pressure", "double"),
    "$.main.temp_max": ("max_temperature", "double"),
    "$.main.temp_min": ("min_temperature", "double"),
    "$.wind.speed": ("wind_speed", "double"),
    "$.wind.deg": ("wind_direction", "double"),
    "$.weather[0].id": ("weather_code", "int"),
    "$.weather[0].description": ("description", "string"),
}

OK_STATUS = 200


def _get(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def with_payload(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed body as ``_v`` (NULL when the text is not JSON)."""
    return df.withColumn("_v", F.try_parse_json(F.col(body)))


def response_status(df: DataFrame, status: str | None = "http_status") -> Column:
    """Whole-record rejection reason: ``http_error``, ``bad_json`` or NULL."""
    bad_json = F.col("_v").isNull()
    if status is None:
        return F.when(bad_json, "bad_json")
    return (F.when(F.col(status) != OK_STATUS, "http_error")
            .when(bad_json, "bad_json"))


def once_per(df: DataFrame, key: str) -> DataFrame:
    """Repeated deliveries of one record (same key, identical rows) count once."""
    return df.dropDuplicates([key])


def _wrapped_arrays(obj: str, fields: dict[str, str | None]) -> list[Column]:
    """An archive object's arrays, each element wrapped in a one-field struct.

    Zipping pads shorter arrays with NULL, and a wrapped present element is never
    NULL, so a NULL wrapper marks a position that some array does not reach.
    """
    wrapped = []
    for name in fields:
        t = "array<string>" if name in _STRING_FIELDS else "array<double>"
        # An absent array counts as an empty one: every position is then short.
        arr = F.coalesce(_get(F.col("_v"), f"$.{obj}.{name}", t), F.array().cast(t))
        wrapped.append(F.transform(arr, lambda x: F.struct(x.alias("v"))).alias(f"{obj}_{name}"))
    return wrapped


def _position_columns(obj: str, fields: dict[str, str | None], time_parser) -> dict[str, Column]:
    """Time, measures and rejection reason of one zipped position ``_e``.

    A weather code outside the integer range gives NULL, like any field that is
    no number.
    """
    raw_time = F.col(f"_e.{obj}_time.v")
    dt = time_parser(raw_time)
    cols = {"raw": raw_time, "datetime": dt}
    for name, out in fields.items():
        elem = F.col(f"_e.{obj}_{name}.v")
        if name in ("sunrise", "sunset"):
            elem = parse_sun_time(elem)
        elif out == "weather_code":
            elem = elem.try_cast("int")
        if out:
            cols[out] = elem
    short = reduce(or_, [F.col(f"_e.{obj}_{name}").isNull() for name in fields])
    cols["reason"] = F.when(dt.isNull(), "bad_timestamp").when(short, "short_array")
    return cols


def _daily_time(text: Column) -> Column:
    return parse_iso_date(text).cast("timestamp_ntz")


OBJECTS = {"hourly": (HOURLY_FIELDS, parse_iso_minute), "daily": (DAILY_FIELDS, _daily_time)}


def _object_positions(df: DataFrame, obj: str) -> DataFrame:
    """One row per position of one archive object, over its longest array.

    Every array is read from the payload once and all work stays linear in its length.
    """
    fields, time_parser = OBJECTS[obj]
    zipped = F.arrays_zip(*_wrapped_arrays(obj, fields))
    return df.select("*", F.posexplode(zipped).alias("position", "_e")).withColumns({
        **_position_columns(obj, fields, time_parser), "object": F.lit(obj),
        "_in_time": F.col(f"_e.{obj}_time").isNotNull()})


def archive_responses_checked(responses: DataFrame) -> DataFrame:
    """Responses once per request, parsed, with a whole-response reason."""
    df = with_payload(once_per(responses, "request_id"))
    return df.withColumn("reason", response_status(df))


def archive_hourly_positions(responses: DataFrame) -> DataFrame:
    """Every hourly position of every accepted response, valid or not."""
    ok = archive_responses_checked(responses).where(F.col("reason").isNull()).drop("reason")
    return _object_positions(ok, "hourly")


def archive_daily_positions(responses: DataFrame) -> DataFrame:
    """Every daily position of every accepted response, valid or not."""
    ok = archive_responses_checked(responses).where(F.col("reason").isNull()).drop("reason")
    return _object_positions(ok, "daily")


def archive_positions(responses: DataFrame) -> DataFrame:
    """Everything a load needs from archive responses, each body parsed once.

    One row per position with its hourly and its daily part as structs (NULL
    where the object is shorter); a response rejected whole gives one row with its
    ``reason`` and no position. ``accepted_rows`` and ``rejected_units`` split the
    stored result. Repeated deliveries are parsed like any other, which is cheaper
    than shuffling all texts to find them; the split drops their repeats.
    """
    df = with_payload(responses)
    df = df.withColumn("reason", response_status(df))
    arrays = [a for obj, (fields, _) in OBJECTS.items() for a in _wrapped_arrays(obj, fields)]
    ok = F.when(F.col("reason").isNull(), F.arrays_zip(*arrays))
    rows = df.select("request_id", "station_id", "requested_at", "reason",
                     F.posexplode_outer(ok).alias("position", "_e"))
    parts = []
    for obj, (fields, time_parser) in OBJECTS.items():
        present = reduce(or_, [F.col(f"_e.{obj}_{name}").isNotNull() for name in fields])
        cols = _position_columns(obj, fields, time_parser)
        parts.append(F.when(present, F.struct(*[c.alias(n) for n, c in cols.items()])).alias(obj))
    return rows.select("request_id", "station_id", "requested_at", "reason", "position", *parts)


def accepted_rows(positions: DataFrame) -> DataFrame:
    """Valid hourly and daily rows of ``archive_positions``, with their data_type."""
    kinds = [positions.where(F.col(obj).isNotNull() & F.col(f"{obj}.reason").isNull()).select(
        "request_id", "station_id", "requested_at", "position", F.lit(obj).alias("data_type"),
        f"{obj}.*").drop("reason", "raw") for obj in OBJECTS]
    return kinds[0].unionByName(kinds[1], allowMissingColumns=True)


def rejected_units(positions: DataFrame) -> DataFrame:
    """Rejected responses and positions of ``archive_positions``, each once."""
    whole = positions.where(F.col("reason").isNotNull()).withColumn("object", F.lit("response"))
    parts = [positions.where(F.col(f"{obj}.reason").isNotNull())
             .withColumns({"object": F.lit(obj), "reason": F.col(f"{obj}.reason")})
             for obj in OBJECTS]
    return reduce(DataFrame.union, [df.select(
        F.lit("archive").alias("source"), "object", F.col("request_id").alias("record_id"),
        F.col("position").cast("int").alias("position"), "reason") for df in [whole, *parts]]).distinct()


HOURLY_COLUMNS = ["temperature", "relative_humidity", "apparent_temperature", "precipitation",
                  "snowfall", "pressure", "wind_speed", "wind_direction", "weather_code"]
DAILY_COLUMNS = ["weather_code", "max_temperature", "min_temperature", "mean_apparent_temp",
                 "precipitation_sum", "snowfall_sum", "max_wind_speed", "dominant_wind_dir",
                 "sunrise", "sunset"]


def parse_archive_hourly(responses: DataFrame) -> DataFrame:
    """Accepted hourly rows: request, station, position, time and nine measures."""
    return (archive_hourly_positions(responses).where(F.col("reason").isNull())
            .select("request_id", "station_id", F.col("position").cast("int"), "datetime",
                    *HOURLY_COLUMNS))


def parse_archive_daily(responses: DataFrame) -> DataFrame:
    """Accepted daily rows: request, station, position, midnight and the daily values."""
    return (archive_daily_positions(responses).where(F.col("reason").isNull())
            .select("request_id", "station_id", F.col("position").cast("int"), "datetime",
                    *DAILY_COLUMNS))


def archive_time_elements(responses: DataFrame) -> DataFrame:
    """Every hourly time string with its parsed value (NULL when it does not parse)."""
    return (archive_hourly_positions(responses)
            .where(F.col("_in_time"))
            .select("request_id", F.col("position").cast("int"), "raw", "datetime"))


def archive_sun_times(responses: DataFrame) -> DataFrame:
    """Daily sunrise and sunset per position, read as wall time."""
    return (archive_daily_positions(responses)
            .select("request_id", F.col("position").cast("int"), "sunrise", "sunset"))


def polls_checked(polls: DataFrame) -> DataFrame:
    """Provider A polls once per poll id, parsed, with a whole-poll reason."""
    df = with_payload(once_per(polls, "poll_id"))
    reason = response_status(df).otherwise(
        F.when(epoch_to_utc(_get(F.col("_v"), "$.dt", "long")).isNull(), "bad_timestamp"))
    return df.withColumn("reason", reason)


def current_fields(v: Column | str = "_v") -> dict[str, Column]:
    """Typed columns of a provider A body (times as UTC instants)."""
    v = F.col(v) if isinstance(v, str) else v
    cols = {
        "obs_utc": epoch_to_utc(_get(v, "$.dt", "long")),
        "sunrise_utc": epoch_to_utc(_get(v, "$.sys.sunrise", "long")),
        "sunset_utc": epoch_to_utc(_get(v, "$.sys.sunset", "long")),
    }
    for path, (name, t) in CURRENT_FIELDS.items():
        cols[name] = _get(v, path, t)
    return cols


CURRENT_COLUMNS = ["obs_utc", "sunrise_utc", "sunset_utc", "temperature", "apparent_temperature",
                   "relative_humidity", "pressure", "max_temperature", "min_temperature",
                   "wind_speed", "wind_direction", "weather_code", "description"]


def parse_current(polls: DataFrame) -> DataFrame:
    """One row per provider A poll with status 200 and a JSON body.

    The condition code and text come from the first ``weather`` entry; an
    empty list or a missing field gives NULL, a missing ``dt`` included
    (loads skip such polls; the quarantine lists them as ``bad_timestamp``).
    """
    df = with_payload(once_per(polls, "poll_id"))
    ok = df.where(response_status(df).isNull())
    return ok.select("poll_id", "station_id", "polled_at",
                     *[c.alias(n) for n, c in current_fields().items()])


def precip_fields(polls_b: DataFrame) -> DataFrame:
    """Provider B rain and snow per poll with their defaults.

    Rain: ``current.precip_mm``, NULL when absent. Snow: ``current.snow_mm``,
    0 when absent or null. Both NULL, and ``parsed`` false, when the body is
    not JSON.
    """
    df = with_payload(once_per(polls_b, "poll_id"))
    parsed = F.col("_v").isNotNull()
    rain = _get(F.col("_v"), "$.current.precip_mm", "double")
    snow = F.coalesce(_get(F.col("_v"), "$.current.snow_mm", "double"), F.lit(0.0))
    return df.select("poll_id", "station_id", "polled_at",
                     F.when(parsed, rain).alias("rain"), F.when(parsed, snow).alias("snow"),
                     parsed.alias("parsed"))


def merge_providers(current: DataFrame, precip: DataFrame) -> DataFrame:
    """Pair each provider A poll with provider B's reply of the same poll.

    Left pairing on ``(station_id, poll_id)``: a missing or unparseable B
    reply gives rain NULL and snow 0.
    """
    b = precip.where("parsed").select("station_id", "poll_id", "rain", "snow",
                                      F.lit(True).alias("has_b"))
    return (current.join(b, ["station_id", "poll_id"], "left")
            .withColumns({"snow": F.coalesce("snow", F.lit(0.0)),
                          "has_b": F.coalesce("has_b", F.lit(False))}))


QUARANTINE_COLUMNS = ["source", "object", "record_id", "position", "reason"]


def quarantine_archive(responses: DataFrame) -> DataFrame:
    """Rejected archive units: whole responses and single array positions.

    A response rejected whole yields one row with a NULL position and its
    positions are not listed.
    """
    return rejected_units(archive_positions(responses))


def quarantine_polls(polls: DataFrame) -> DataFrame:
    """Rejected provider A polls: error status, broken JSON or no time."""
    return (polls_checked(polls).where(F.col("reason").isNotNull())
            .select(F.lit("current").alias("source"), F.lit("poll").alias("object"),
                    F.col("poll_id").alias("record_id"),
                    F.lit(None).cast("int").alias("position"), "reason"))


def quarantine(responses: DataFrame, polls: DataFrame) -> DataFrame:
    """All rejected units of archive responses and provider A polls."""
    return quarantine_archive(responses).unionByName(quarantine_polls(polls))
