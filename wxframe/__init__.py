"""wxframe: weather-station time series on Apache Spark.

The package turns archive and live JSON feeds into one observation table,
derives calendar, lag, rolling and cyclical features, prepares sequence
datasets, trains models for condition, temperature and humidity, and
publishes multi-day forecasts for any number of stations, in batch or with
Structured Streaming.

Layout:

* ``sources``    - table schemas and readers, JSON payload parsers, request
                   tables, forecast files.
* ``functions``  - column expressions (part of day, time parsing, wind
                   components, calendar parts, ...).
* ``operators``  - DataFrame operators: skew-safe series windows, lookups,
                   aggregates, table maintenance, model preparation.
* ``plans``      - whole jobs that read tables and return DataFrames.
* ``streaming``  - Structured Streaming versions of ingest, feature and
                   forecast jobs.
"""

__version__ = "0.1.0"
