"""Replay the run-request log: every request reloads its batch, in request order.

Each reload of batch D puts the same rows back (the clean batch of D does not depend on
the request), so the final target is fixed by two facts per date: its clean rows, and
the id base of the last request that loaded it.  The base of a request is the largest
id present just before it, which is the starting maximum plus the sizes of all earlier
non-empty reloads; those prefix sums are computed with a range-partitioned running
total, so the request log never passes through one task or the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsload import spec
from obsload.functions.times import event_date
from obsload.operators.dedup import keep_first
from obsload.operators.filters import complete_condition, request_condition
from obsload.operators.ids import assign_dense_ids, running_total
from obsload.operators.project import clean_projection, truncate_note
from obsload.sinks.side_tables import append_rows, status_texts
from obsload.sinks.target import TargetTable, stage
from obsload.sources.feed import resolve_process_date

REQUEST_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("process_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_loaded", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def clean_batches_for_dates(analyses: DataFrame, dates: DataFrame, lookback: int = spec.LOOKBACK_DAYS) -> DataFrame:
    """Clean batches of arbitrary process dates (``dates``: one ``_pd`` date per row).

    Days are put into bins as wide as a window, so each window meets at most two bins and an
    event is compared only with the windows that reach its own bin."""

    def bin_of(day: Column) -> Column:
        return F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 1))) / F.lit(lookback + 1))

    start = F.date_sub("_pd", lookback)
    windows = dates.select("_pd").distinct().withColumn("_bin", F.explode(F.array_distinct(F.array(bin_of(start), bin_of(F.col("_pd"))))))
    rows = truncate_note(analyses.where(request_condition() & complete_condition())).withColumn("_ev", event_date("time21_5"))
    joined = rows.withColumn("_bin", bin_of(F.col("_ev"))).join(windows, "_bin").where(F.col("_ev").between(start, F.col("_pd")))
    kept = keep_first(joined, ["_pd", "time21_5"])
    return clean_projection(kept, F.col("_pd").cast("string"))


def replay_run_requests(requests: DataFrame, analyses: DataFrame, target: TargetTable, runs_location: str) -> None:
    """Apply every request in order of ``requested_at`` (ties: ``run_id``); invalid dates
    change nothing.  Writes the final target and one run row per request."""
    spark = requests.sparkSession
    resolved = resolve_process_date(requests).join(requests.select("run_id", "requested_at"), "run_id")
    valid = resolved.where("valid").select("run_id", "requested_at", "process_date", F.to_date("process_date").alias("_pd"))
    clean = stage(clean_batches_for_dates(analyses, valid), spark, "replay-clean")
    sizes = clean.groupBy("process_date").agg(F.count(F.lit(1)).alias("_n"))
    reqs = valid.join(sizes, "process_date", "left").withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
    reqs = running_total(reqs, ["requested_at", "run_id"], "_n", "_n_before")
    reqs = stage(reqs, spark, "replay-requests")

    # Empty reloads before the first non-empty one may remove the batch holding the
    # starting maximum; afterwards the maximum is always the last inserted batch.
    # The first non-empty reload, its time carried as text so no session zone shifts it.
    first_load = (
        reqs.where(F.col("_n") > 0)
        .agg(F.min(F.struct("requested_at", "run_id")).alias("f"))
        .select(F.col("f.requested_at").cast("string").alias("at"), F.col("f.run_id").alias("run_id"))
        .collect()[0]
    )
    early_empty = reqs.where(F.col("_n") == 0)
    if first_load["at"] is not None:
        first_key = F.struct(F.lit(first_load["at"]).cast("timestamp_ntz"), F.lit(first_load["run_id"]).cast("long"))
        early_empty = early_empty.where(F.struct("requested_at", "run_id") < first_key)
    stored = target.read()
    remaining = stored.join(early_empty.select("process_date").distinct(), "process_date", "left_anti")
    start_max = int(remaining.agg(F.max("id")).collect()[0][0] or 0)

    last_base = (
        reqs.where(F.col("_n") > 0)
        .groupBy("process_date")
        .agg(F.max_by(F.col("_n_before"), F.struct("requested_at", "run_id")).alias("_base"))
        .withColumn("_base", F.col("_base") + F.lit(start_max))
    )
    numbered = assign_dense_ids(clean, ["process_date", "datetime_event"], 0, id_col="_pos")
    first_pos = numbered.groupBy("process_date").agg(F.min("_pos").alias("_first"))
    new_rows = (
        numbered.join(first_pos, "process_date")
        .join(last_base, "process_date")
        .withColumn("id", (F.col("_base") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long"))
        .select(*spec.TARGET_COLUMNS)
    )
    dates = [r[0] for r in reqs.select("process_date").distinct().collect()]
    target.replace_batches(new_rows, dates)

    runs = resolved.join(reqs.select("run_id", "_n"), "run_id", "left")
    ok = F.col("valid")
    subject, body = status_texts(ok)
    append_rows(
        runs.select(
            "run_id",
            "process_date",
            F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
            F.col("_n").alias("n_loaded"),
            subject.alias("subject"),
            body.alias("body"),
        ),
        runs_location,
        REQUEST_RUNS_SCHEMA,
    )
