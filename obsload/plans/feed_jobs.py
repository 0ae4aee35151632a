"""Jobs over recorded feed responses: run outcomes, per-date batches and weekly loads.

Every fetch is checked on its own: the gate (status and body shape), then its records
(a missing required field, or a complete record whose time does not parse, fails the
run).  A run for process date D uses D's latest fetch.  Records keep their position in
the body as ``src_seq``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsload import spec
from obsload.functions.times import event_date, parse_date_text
from obsload.operators.filters import complete_condition, request_condition
from obsload.operators.quality import alert_rows, load_profile, rule_counts
from obsload.plans.batches import clean_batches_by_row_date, date_spine
from obsload.plans.target import reload_batch, with_new_ids
from obsload.sinks.side_tables import ALERTS_SCHEMA, RUNS_SCHEMA, append_rows, status_texts
from obsload.sinks.target import TargetTable, stage
from obsload.sources.feed import decode_responses, explode_records, latest_fetch, record_flags, request_url
from obsload.sources.http import fetch_feed, store_responses

# Answers requests (request_id, process_date, url) with status, fetched_at and body.
Fetch = Callable[[DataFrame], DataFrame]


def decode_once(responses: DataFrame) -> DataFrame:
    """Decoded responses, kept so that their outcome and their records share one decoding."""
    return stage(decode_responses(responses), responses.sparkSession, "decoded-responses")


def latest_responses(responses: DataFrame) -> DataFrame:
    """The responses that runs use: the latest fetch of each process date, chosen without
    reading a body."""
    return responses.join(latest_fetch(responses).select("fetch_id"), "fetch_id", "left_semi")


def fetch_outcomes(decoded: DataFrame) -> DataFrame:
    """Per decoded fetch: ``fetch_id``, ``process_date`` (``yyyy-MM-dd``, or the raw text when
    it is not a date), ``_date`` (date or NULL), ``reason`` (NULL on success), ``n_loaded``
    (clean batch size, NULL on failure), and how many records it has, in the window, passing
    the request filters, and complete.

    Record checks are combined per (fetch, event-time text), where a key with any complete
    in-window row passing the filters is one clean row, then per fetch."""
    fetches = decoded.select("fetch_id", "process_date", "_date", F.col("gate").alias("_gate"))
    records = explode_records(decoded, ["fetch_id", "_date"])
    flags = record_flags()
    in_window = event_date("time21_5").between(F.date_sub("_date", spec.LOOKBACK_DAYS), F.col("_date"))
    stages = {
        "n_records": F.lit(True),
        "n_window": in_window,
        "n_filtered": in_window & request_condition(),
        "n_complete": in_window & request_condition() & complete_condition(),
    }
    counted = {"_n_missing": flags["missing_required"], "_n_bad_time": flags["bad_time"], **stages}
    per_key = records.groupBy("fetch_id", "time21_5").agg(*[F.count_if(c).alias(n) for n, c in counted.items()])
    checks = per_key.groupBy("fetch_id").agg(
        F.count_if(F.col("n_complete") > 0).alias("_n_clean"), *[F.sum(n).alias(n) for n in counted]
    )
    joined = fetches.join(checks, "fetch_id", "left")
    reason = (
        F.when(F.col("_date").isNull(), F.lit("bad_process_date"))
        .when(F.col("_gate").isNotNull(), F.col("_gate"))
        .when(F.coalesce(F.col("_n_missing"), F.lit(0)) > 0, F.lit("missing_required"))
        .when(F.coalesce(F.col("_n_bad_time"), F.lit(0)) > 0, F.lit("bad_time"))
    )
    return joined.select(
        "fetch_id",
        "process_date",
        "_date",
        reason.alias("reason"),
        F.when(reason.isNull(), F.coalesce(F.col("_n_clean"), F.lit(0))).cast("long").alias("n_loaded"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in stages],
    )


def _run_rows(outcomes: DataFrame) -> DataFrame:
    """Run status rows (fetch_id, process_date, status, n_loaded, subject, body)."""
    ok = F.col("reason").isNull()
    subject, body = status_texts(ok)
    return outcomes.select(
        "fetch_id",
        "process_date",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        "n_loaded",
        subject.alias("subject"),
        body.alias("body"),
    )


def run_status(responses: DataFrame) -> DataFrame:
    """One run status row per fetch: would the weekly run on it succeed, and how many rows
    would it load."""
    return _run_rows(fetch_outcomes(decode_once(responses)))


def chosen_fetches(responses: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per process date: the latest fetch with its outcome (``reason`` NULL on success).
    ``decoded`` holds these fetches."""
    outcomes = fetch_outcomes(decoded).select("fetch_id", "reason", "n_loaded")
    return latest_fetch(responses).join(outcomes, "fetch_id", "left")


def failed_dates(responses: DataFrame) -> DataFrame:
    """Process dates whose latest fetch cannot be loaded, with the reason."""
    chosen = chosen_fetches(responses, decode_once(latest_responses(responses)))
    return chosen.where(F.col("reason").isNotNull()).select("process_date", "fetch_id", "reason", F.col("n_fetches").cast("long"))


def clean_fetches(decoded: DataFrame, good: DataFrame) -> DataFrame:
    """The clean batches of the decoded fetches that ``good`` names by ``fetch_id``."""
    records = explode_records(decoded.join(good.select("fetch_id"), "fetch_id", "left_semi"), ["fetch_id", "_date"])
    return clean_batches_by_row_date(records, "_date", ["fetch_id"]).drop("fetch_id")


def feed_batches(responses: DataFrame) -> DataFrame:
    """The clean batch of every process date whose latest fetch succeeds, in one pass."""
    decoded = decode_once(latest_responses(responses))
    return clean_fetches(decoded, fetch_outcomes(decoded).where(F.col("reason").isNull()))


def feed_stage_counts(responses: DataFrame) -> DataFrame:
    """Per successful fetch: records, in window, passing the request filters, complete, clean."""
    good = fetch_outcomes(decode_once(responses)).where(F.col("reason").isNull())
    return good.select(
        "fetch_id", "process_date", "n_records", "n_window", "n_filtered", "n_complete", F.col("n_loaded").alias("n_clean")
    )


def load_fetches(responses: DataFrame, target: TargetTable, base: int) -> DataFrame:
    """Replace the batches of all dates whose latest fetch succeeded, under ids above ``base``;
    failed dates keep their stored rows.  Returns one run status row per date."""
    decoded = decode_once(latest_responses(responses))
    chosen = stage(chosen_fetches(responses, decoded), responses.sparkSession, "chosen-fetches")
    good = chosen.where(F.col("reason").isNull())
    ok_dates = [r[0] for r in good.select("process_date").collect()]
    target.replace_batches(with_new_ids(clean_fetches(decoded, good), base), ok_dates, arranged=True)
    return _run_rows(chosen)


def feed_backfill_reload(responses: DataFrame, target: TargetTable, runs_location: str) -> None:
    """Load every successfully fetched week into the target in one job and append one run
    status row per date to the runs table; see :func:`load_fetches`."""
    append_rows(load_fetches(responses, target, target.max_id()), runs_location, RUNS_SCHEMA)


def weekly_cme_etl(
    responses: DataFrame,
    rules: DataFrame,
    target: TargetTable,
    process_date: str | dt.date,
    runs_location: str,
    alerts_location: str,
    profile: str = spec.DEFAULT_PROFILE,
) -> dict:
    """The weekly job for process date D: pick D's latest fetch, validate the response and
    every record, clean the batch, write alert rows, replace batch D, record the run.

    Only D's fetches are read: the latest one is chosen from their metadata, and only its
    body is decoded.  A failed run appends an error run row and leaves the target
    unchanged; an unexpected error is recorded the same way and then raised.  Returns a
    small summary: ``status``, ``fetch_id``, ``reason``, ``n_loaded``."""
    spark = responses.sparkSession
    d = spec.date_text(process_date)
    summary = {"status": "error", "fetch_id": None, "reason": "no_fetch", "n_loaded": None}
    try:
        mine = responses.where(parse_date_text("process_date") == F.lit(spec.as_date(d)))
        latest = latest_fetch(mine.drop("body")).collect()
        if latest:
            fetch_id = latest[0]["fetch_id"]
            decoded = decode_once(responses.where(F.col("fetch_id") == F.lit(fetch_id)))
            outcome = fetch_outcomes(decoded).collect()[0]
            summary = {
                "status": "ok" if outcome["reason"] is None else "error",
                "fetch_id": fetch_id,
                "reason": outcome["reason"],
                "n_loaded": outcome["n_loaded"],
            }
        if summary["status"] == "ok":
            rule_list = load_profile(rules, profile)
            clean = stage(clean_fetches(decoded, decoded), spark, "weekly-clean")
            append_rows(alert_rows(rule_counts(clean, rule_list)), alerts_location, ALERTS_SCHEMA)
            reload_batch(target, clean, d)
    except Exception as e:
        summary = {**summary, "status": "error", "reason": f"failed: {type(e).__name__}"}
        _append_run(spark, summary, d, runs_location)
        raise
    _append_run(spark, summary, d, runs_location)
    return summary


def fetch_and_load(
    rules: DataFrame,
    target: TargetTable,
    process_date: str | dt.date,
    responses_location: str,
    runs_location: str,
    alerts_location: str,
    profile: str = spec.DEFAULT_PROFILE,
    fetch: Fetch = fetch_feed,
    endpoint: str = spec.DEFAULT_ENDPOINT,
) -> dict:
    """Request the week of process date D from the feed API, keep the answer in the responses
    table at ``responses_location``, and run :func:`weekly_cme_etl` on exactly that answer."""
    request = week_requests(date_spine(rules.sparkSession, process_date, process_date), endpoint)
    answer = store_responses(fetch(request), responses_location)
    return weekly_cme_etl(answer, rules, target, process_date, runs_location, alerts_location, profile)


def week_requests(dates: DataFrame, endpoint: str = spec.DEFAULT_ENDPOINT) -> DataFrame:
    """The feed request for the week of each ``process_date`` (a date)."""
    day = F.col("process_date")
    return dates.select(
        F.datediff(day, F.lit(dt.date(1970, 1, 1))).cast("long").alias("request_id"),
        day.cast("string").alias("process_date"),
        request_url(F.date_sub(day, spec.LOOKBACK_DAYS), day, endpoint).alias("url"),
    )


def catch_up_missing_weeks(
    target: TargetTable,
    first: str | dt.date,
    last: str | dt.date,
    responses_location: str,
    runs_location: str,
    fetch: Fetch = fetch_feed,
    endpoint: str = spec.DEFAULT_ENDPOINT,
    parallel_requests: int = 8,
) -> None:
    """Request every week of ``[first, last]`` that has no batch, and load those that succeed.

    All weeks are requested and loaded in one job; one that fails leaves the others alone and
    is requested again next time.  A batch stored under another spelling of its date counts.
    The answers are kept in the responses table and each week gets a run status row."""
    spark = target.spark
    stored = spark.createDataFrame([(key,) for key in target.keys()], "key string").select(parse_date_text("key").alias("process_date"))
    missing = date_spine(spark, first, last).join(stored, "process_date", "left_anti")
    answers = store_responses(fetch(week_requests(missing, endpoint).repartition(parallel_requests)), responses_location)
    feed_backfill_reload(answers, target, runs_location)


def _append_run(spark, summary: dict, process_date: str, runs_location: str) -> None:
    subject = spec.STATUS_OK_SUBJECT if summary["status"] == "ok" else spec.STATUS_ERROR_SUBJECT
    n_loaded = summary["n_loaded"] if summary["status"] == "ok" else None
    run = spark.createDataFrame(
        [(summary["fetch_id"], process_date, summary["status"], n_loaded, subject, spec.STATUS_BODY_PREFIX + subject)],
        RUNS_SCHEMA,
    )
    append_rows(run, runs_location, RUNS_SCHEMA)
