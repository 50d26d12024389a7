"""Shared pieces of the reference SQL (DuckDB dialect) kept beside the jobs.

Each job module defines ``<NAME>_SQL`` constants stating in plain SQL what
the job returns; the tests run them over the same tables and compare.
"""

from wxframe.sources.tables import READING_COLUMNS, MEASURES

# Readings with NaN read as NULL, the library's convention for missing.
CLEAN_READINGS = "clean AS (SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in MEASURES else c
    for c in READING_COLUMNS) + " FROM readings)"

# Part of day by local hour.
PERIOD = ("CASE WHEN hour(datetime) >= 18 THEN 'Evening' WHEN hour(datetime) >= 12 "
          "THEN 'Afternoon' WHEN hour(datetime) >= 6 THEN 'Morning' ELSE 'Night' END")

SERIES_WINDOW = "PARTITION BY station_id ORDER BY datetime, id"

# A 'YYYY-MM-DD' text of a real calendar date, else NULL.
def iso_date(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST({col} AS DATE) END")
