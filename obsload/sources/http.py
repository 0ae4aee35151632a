"""Fetch the feed API, in parallel, as rows of a responses table.

Requests are spread over tasks (``mapInPandas``): each task sends the requests of its
rows through a transport - a function ``url -> (status, body)`` - and emits one response
row per request.  The default transport uses ``urllib`` with a timeout and a bounded
number of retries on 429 and 5xx; a failed connection gives a NULL status and body.  The
access key is appended only when a request is sent and is never stored.

:func:`replay_responses` answers the same requests from a table of recorded responses
(the latest recording per URL), which is how runs are reproduced without the network.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsload import spec
from obsload.operators.ids import assign_dense_ids
from obsload.sinks.target import stage

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("process_date", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

Transport = Callable[[str], tuple]


def urllib_transport(timeout: float = 30.0, retries: int = 2, backoff: float = 2.0) -> Transport:
    """A transport over ``urllib``: retries 429 and 5xx answers, NULLs when nothing answers."""

    def send(url: str):
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as r:
                    return r.status, r.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as e:
                status, body = e.code, e.read().decode("utf-8", errors="replace")
                if status != 429 and status < 500 or attempt == retries:
                    return status, body
            except (urllib.error.URLError, OSError):
                if attempt == retries:
                    return None, None
            time.sleep(backoff * (attempt + 1))
        return None, None

    return send


def fetch_feed(
    requests: DataFrame,
    transport: Transport | None = None,
    api_key: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One response row per request row (``request_id``, ``process_date``, ``url``).

    ``partitions`` bounds how many requests run at once across the cluster."""
    send = transport or urllib_transport()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rid, pdate, url in zip(batch["request_id"], batch["process_date"], batch["url"]):
                try:
                    status, body = send(url if not api_key else f"{url}&api_key={api_key}")
                except OSError:  # the network's errors; one request must not fail the others
                    status, body = None, None
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                answer = (rid, pdate, url, status, now, body)
                yield pd.DataFrame([answer], columns=[f.name for f in FETCHED_SCHEMA.fields]).astype({"status": "Int32"})

    if partitions:
        requests = requests.repartition(partitions)
    return requests.select("request_id", "process_date", "url").mapInPandas(fetch, FETCHED_SCHEMA)


def replay_responses(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Answer requests from recorded responses: the latest recording of each URL, or a
    NULL status and body when the URL was never recorded."""
    latest = recorded.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_r")).select("url", "_r.fetch_id")
    # Bodies take part only once it is known which ones answer.
    answers = recorded.select("fetch_id", "status", "fetched_at", "body")
    chosen = requests.join(latest, "url", "left").join(answers, "fetch_id", "left")
    return chosen.select("request_id", "process_date", "url", "status", "fetched_at", "body")


def store_responses(fetched: DataFrame, location: str) -> DataFrame:
    """Append fetched responses to the responses table at ``location`` and return what
    was stored.

    Every action on a fetching DataFrame sends its requests again, so responses are
    written once and read back; each gets a ``fetch_id`` above the largest stored one,
    in order of ``fetched_at``, then process date and URL."""
    spark = fetched.sparkSession
    try:
        base = int(spark.read.schema(spec.RESPONSES_SCHEMA).parquet(location).agg(F.max("fetch_id")).collect()[0][0] or 0)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        base = 0
    rows = stage(fetched.select("process_date", "url", "status", "fetched_at", "body"), spark, "fetched")
    numbered = assign_dense_ids(rows, ["fetched_at", "process_date", "url"], base, id_col="fetch_id")
    numbered.select(*spec.RESPONSES_SCHEMA.fieldNames()).write.mode("append").parquet(location)
    return spark.read.schema(spec.RESPONSES_SCHEMA).parquet(location).where(F.col("fetch_id") > F.lit(base))
