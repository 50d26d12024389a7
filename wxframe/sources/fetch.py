"""Fetching responses for request tables on the executors.

The HTTP client is injected: ``fetch`` takes one request as a dict and
returns ``(http_status, body)``. Requests are spread over tasks with
``mapInPandas``, so fetching scales with the cluster and responses land as
rows in the same shape as the stored response tables. Replaying landed
files is just another ``fetch`` function.

A call that breaks off costs one reply, not the job: it gives a row with status
``CALL_FAILED`` and the error as its body, which the loads put in quarantine.
``fetch_again`` calls failed requests once more after a wait.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxframe.session import new_location
from wxframe.sources.payloads import OK_STATUS

Fetch = Callable[[dict], tuple[int, str]]

# Status of a call that gave no reply at all.
CALL_FAILED = 0
RETRY_WAIT_SECONDS = 300

# Requests a task holds at once, with their replies: long texts, several copies of each.
REQUESTS_AT_ONCE = 100
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

ARCHIVE_OUT = ("request_id long, station_id long, requested_at timestamp, start_date date, "
               "end_date date, timezone string, http_status int, body string")
CURRENT_OUT = "poll_id long, station_id long, provider string, polled_at timestamp, " \
              "http_status int, body string"


def _reply(fetch: Fetch, request: dict) -> tuple[int, str]:
    """The reply to a request, or the error that kept it from coming."""
    try:
        status, body = fetch(request)
        return int(status), body
    except Exception as error:
        return CALL_FAILED, f"{type(error).__name__}: {error}"


def _apply(requests: DataFrame, fetch: Fetch, schema: str, build) -> DataFrame:
    def run(batches):
        for pdf in batches:
            rows = [build(rec, *_reply(fetch, rec)) for rec in pdf.to_dict("records")]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    return requests.mapInPandas(run, schema)


def fetch_archive(requests: DataFrame, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """Archive responses for an archive request table (one row per request)."""
    reqs = requests.withColumns({
        "request_id": F.xxhash64("station_id", "chunk_start", "chunk_end"),
        "requested_at": F.current_timestamp()})
    if parallelism:
        reqs = reqs.repartition(parallelism)

    def build(rec, status, body):
        return [rec["request_id"], rec["station_id"], rec["requested_at"], rec["chunk_start"],
                rec["chunk_end"], rec["timezone"], int(status), body]

    return _apply(reqs, fetch, ARCHIVE_OUT, build)


def landed_replies(polls_a: DataFrame, polls_b: DataFrame) -> DataFrame:
    """Replies that landed earlier, in the shape ``fetch_current`` returns."""
    a = polls_a.withColumn("provider", F.lit("A"))
    b = polls_b.withColumns({"provider": F.lit("B"), "http_status": F.lit(200)})
    return a.unionByName(b)


def polls_by_provider(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fetched replies as the two tables that the parsers read.

    Provider A keeps its error replies, which the loads put in quarantine. An
    error reply of provider B counts as no reply.
    """
    a = replies.where(F.col("provider") == "A").drop("provider")
    b = replies.where((F.col("provider") == "B") & (F.col("http_status") == 200))
    return a, b.drop("provider", "http_status")


def fetch_current(requests: DataFrame, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """Current-conditions responses for a polling round (one row per provider)."""
    reqs = requests.withColumn("polled_at", F.current_timestamp())
    if parallelism:
        reqs = reqs.repartition(parallelism)

    def build(rec, status, body):
        return [rec["poll_id"], rec["station_id"], rec["provider"], rec["polled_at"],
                int(status), body]

    return _apply(reqs, fetch, CURRENT_OUT, build)


def fetch_again(requests: DataFrame, fetch: Fetch,
                wait_seconds: float = RETRY_WAIT_SECONDS) -> DataFrame:
    """Call every request, and those that failed once more after a wait.

    A call fails if it breaks off, its status isn't 200 or its body isn't JSON. Returns
    the requests with attempts, http_status and body of their last call. ``fetch``
    also finds ``attempt`` (1 or 2) in the request. Replies are stored after each
    round, so nothing that came is asked for again.
    """
    spark = requests.sparkSession
    own = requests.drop("attempts", "http_status", "body")
    replied = T.StructType([*own.schema, T.StructField("attempts", T.IntegerType()),
                            T.StructField("http_status", T.IntegerType()),
                            T.StructField("body", T.StringType())])

    def called(rows: DataFrame, attempt: int) -> DataFrame:
        def run(batches):
            for pdf in batches:
                replies = [_reply(fetch, rec | {"attempt": attempt}) for rec in pdf.to_dict("records")]
                yield pdf.assign(attempts=attempt, http_status=[r[0] for r in replies],
                                 body=[r[1] for r in replies])

        path = new_location(spark, "replies")
        usual = spark.conf.get(BATCH_SETTING)
        spark.conf.set(BATCH_SETTING, str(REQUESTS_AT_ONCE))
        try:
            rows.select(*own.columns).mapInPandas(run, replied).write.mode("errorifexists").parquet(path)
        finally:
            spark.conf.set(BATCH_SETTING, usual)
        return spark.read.schema(replied).parquet(path)

    first = called(requests, 1)
    good = (F.col("http_status") == OK_STATUS) & F.try_parse_json("body").isNotNull()
    failed = first.where(~good)
    if failed.isEmpty():
        return first
    time.sleep(wait_seconds)
    return first.where(good).unionByName(called(failed, 2))
