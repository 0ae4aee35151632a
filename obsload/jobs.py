"""Every job as a function of ``(spark, tables_dir, **parameters)``.

``tables_dir`` is a folder holding the landed tables as ``<name>.parquet``.  Jobs that
write (the target, side tables, streams) work in fresh folders under the session's
checkpoint folder: the existing target ``cme_loaded`` is first stored there as a new table
of the catalog, and the job's result is read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsload import spec
from obsload.operators import dedup, filters, project, quality
from obsload.plans import batches, feed_jobs, replay, restart, stats, storms, target as target_jobs
from obsload.session import new_work_dir
from obsload.sinks.side_tables import ALERTS_SCHEMA, RUNS_SCHEMA, append_rows, read_rows
from obsload.sinks.target import TargetTable, import_target
from obsload.sources import feed, http
from obsload.sources.tables import read_analyses, read_loaded, read_responses, read_rules, read_run_requests, stream_table
from obsload.streaming import jobs as streams
from obsload.streaming.feed_load import start_feed_load

D = spec.DEFAULT_PROCESS_DATE
FIRST = spec.DEFAULT_FIRST_DATE
LAST = spec.DEFAULT_LAST_DATE


def _new_name(kind: str) -> str:
    """A table name that the catalog does not have yet."""
    return f"{kind}_{uuid.uuid4().hex[:12]}"


def _target(spark: SparkSession, tables_dir: str, name: str | None = None) -> TargetTable:
    """A writable copy of the existing target, as a new table of the catalog."""
    return import_target(spark, read_loaded(spark, tables_dir), name or _new_name("cme_target"), new_work_dir(spark, "target"))


# -- filters and projections over landed analyses ---------------------------------------
def filter_window(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """Landed analyses whose event date lies in the 8-day window ending on ``process_date``."""
    return filters.filter_window(read_analyses(spark, tables_dir), process_date)


def filter_most_accurate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed analyses flagged as the most accurate analysis of their CME."""
    return filters.filter_most_accurate(read_analyses(spark, tables_dir))


def filter_min_speed(spark: SparkSession, tables_dir: str, floor: float = spec.MIN_SPEED) -> DataFrame:
    """Landed analyses at or above ``floor`` km/s (32-bit comparison, NaN dropped)."""
    return filters.filter_min_speed(read_analyses(spark, tables_dir), floor)


def filter_min_half_angle(spark: SparkSession, tables_dir: str, floor: float = spec.MIN_HALF_ANGLE) -> DataFrame:
    """Landed analyses at or above ``floor`` degrees of half angle."""
    return filters.filter_min_half_angle(read_analyses(spark, tables_dir), floor)


def filter_catalog(spark: SparkSession, tables_dir: str, name: str = spec.CATALOG_ALL) -> DataFrame:
    """Landed analyses of one catalog, matched exactly; ``ALL`` keeps every row."""
    return filters.filter_catalog(read_analyses(spark, tables_dir), name)


def source_filters(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """The feed request's window and fixed filters applied to landed analyses."""
    return filters.source_filters(read_analyses(spark, tables_dir), process_date)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed analyses that carry all 11 feed fields and no NaN."""
    return filters.drop_incomplete(read_analyses(spark, tables_dir))


def over_threshold(spark: SparkSession, tables_dir: str, column: str = "speed", limit_text: str = "1000") -> DataFrame:
    """Landed analyses strictly above a limit configured as text."""
    return filters.over_threshold(read_analyses(spark, tables_dir), column, limit_text)


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed analysis per exact event-time text, the lowest ``src_seq``."""
    return dedup.dedup_by_key(read_analyses(spark, tables_dir))


def standardize_columns(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """Landed analyses under the target's column names, stamped with ``process_date``."""
    return project.standardize_columns(read_analyses(spark, tables_dir), process_date)


def event_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date and time of day of every analysis, NULL when the time does not parse."""
    a = read_analyses(spark, tables_dir).where(F.col("time21_5").isNotNull())
    return project.event_date_time(a.select("src_seq", "time21_5")).distinct()


def truncate_note(spark: SparkSession, tables_dir: str, n: int = spec.NOTE_LENGTH) -> DataFrame:
    """Notes cut to the target's 255-character limit, with whether they were cut."""
    a = read_analyses(spark, tables_dir).select("src_seq", "note")
    return project.truncate_note(a, n).select("src_seq", "note", "truncated").distinct()


# -- clean batches ----------------------------------------------------------------------
def clean_batch(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """The clean batch of ``process_date`` as the weekly job loads it."""
    return batches.clean_batch(read_analyses(spark, tables_dir), process_date)


def batch_preview(spark: SparkSession, tables_dir: str, process_date: str = D, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a clean batch by event-time text."""
    return batches.batch_preview(batches.clean_batch(read_analyses(spark, tables_dir), process_date), n)


def weekly_backfill(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Every weekly clean batch from ``first`` to ``last`` in one pass."""
    return batches.weekly_clean_batches(read_analyses(spark, tables_dir), first, last)


def batch_measure_summary(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Rows, speeds and half angles of every weekly clean batch, for trend dashboards."""
    return batches.measure_summary(weekly_backfill(spark, tables_dir, first, last), first, last)


def catalog_mix(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Analyses per catalog in every weekly clean batch, however the name was typed."""
    return batches.catalog_mix(weekly_backfill(spark, tables_dir, first, last))


def stage_counts(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Rows surviving each cleaning stage, per weekly batch, zeros included."""
    return batches.stage_counts(read_analyses(spark, tables_dir), first, last)


def duplicate_groups(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Keys that deduplication collapses in each weekly batch, with the kept row."""
    return batches.duplicate_groups(read_analyses(spark, tables_dir), first, last)


def window_membership(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Every weekly window each analysis belongs to."""
    return batches.window_membership(read_analyses(spark, tables_dir), first, last)


def rerun_plan(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Weekly batches that analyses landing after their run would change."""
    return batches.rerun_plan(read_analyses(spark, tables_dir), first, last)


def late_arrivals(spark: SparkSession, tables_dir: str, min_days: int = 8) -> DataFrame:
    """Analyses that landed at least ``min_days`` after their event, and how late."""
    return batches.late_arrivals(read_analyses(spark, tables_dir), min_days)


def quarantine_rows(spark: SparkSession, tables_dir: str, quarantine_location: str | None = None) -> DataFrame:
    """Rows kept out of every batch by bad data, written to a quarantine table."""
    location = quarantine_location or new_work_dir(spark, "quarantine")
    batches.quarantine_reasons(read_analyses(spark, tables_dir)).write.mode("append").parquet(location)
    return spark.read.schema("src_seq bigint, file_id bigint, time21_5 string, reason string").parquet(location)


# -- rules and alerts -------------------------------------------------------------------
def rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured threshold rule with its limit as a float and whether it is usable."""
    return quality.rule_validation(read_rules(spark, tables_dir))


def threshold_counts(spark: SparkSession, tables_dir: str, process_date: str = D, profile: str = spec.DEFAULT_PROFILE) -> DataFrame:
    """Rows of one clean batch above each rule of a profile, zeros included."""
    rules = quality.load_profile(read_rules(spark, tables_dir), profile)
    clean = batches.clean_batch(read_analyses(spark, tables_dir), process_date)
    return quality.rule_counts(clean, rules, by=[]).select("rule_name", "column_name", "limit_value", "n_records")


def speed_alert(spark: SparkSession, tables_dir: str, process_date: str = D, limit_text: str = "1000") -> DataFrame:
    """The speed alert of one clean batch, or no row when nothing is faster than the limit."""
    clean = batches.clean_batch(read_analyses(spark, tables_dir), process_date)
    return quality.single_rule_alert(clean, process_date, "max_speed", "speed", limit_text)


def half_angle_alert(spark: SparkSession, tables_dir: str, process_date: str = D, limit_text: str = "50") -> DataFrame:
    """The half-angle alert of one clean batch, or no row when nothing is wider than the limit."""
    clean = batches.clean_batch(read_analyses(spark, tables_dir), process_date)
    return quality.single_rule_alert(clean, process_date, "max_half_angle", "halfAngle", limit_text)


def alert_messages(spark: SparkSession, tables_dir: str, process_date: str = D, profile: str = spec.DEFAULT_PROFILE) -> DataFrame:
    """Alert subjects and messages of one profile that fire on one clean batch."""
    rules = quality.load_profile(read_rules(spark, tables_dir), profile)
    clean = batches.clean_batch(read_analyses(spark, tables_dir), process_date)
    return quality.alert_rows(quality.rule_counts(clean, rules))


def alerts_report(
    spark: SparkSession,
    tables_dir: str,
    profile: str = spec.DEFAULT_PROFILE,
    first: str = FIRST,
    last: str = LAST,
    alerts_location: str | None = None,
) -> DataFrame:
    """Alert rows of one profile on every weekly batch, appended to an alerts table."""
    rules = quality.load_profile(read_rules(spark, tables_dir), profile)
    clean = batches.weekly_clean_batches(read_analyses(spark, tables_dir), first, last)
    location = alerts_location or new_work_dir(spark, "alerts")
    append_rows(quality.alert_rows(quality.rule_counts(clean, rules)), location, ALERTS_SCHEMA)
    return read_rows(spark, location, ALERTS_SCHEMA)


def note_width_audit(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """Clean-batch notes that were cut, or still exceed 256 UTF-8 bytes after the cut."""
    a = read_analyses(spark, tables_dir)
    rows = a.where(filters.request_condition() & filters.complete_condition() & filters.window_condition("time21_5", process_date))
    kept = dedup.keep_first(rows, ["time21_5"])
    stored = F.substring("note", 1, spec.NOTE_LENGTH)
    return kept.select(
        F.col("time21_5").alias("datetime_event"),
        F.char_length("note").alias("n_chars_raw"),
        F.char_length(stored).alias("n_chars_stored"),
        F.octet_length(stored).alias("n_bytes_stored"),
    ).where((F.col("n_chars_raw") > spec.NOTE_LENGTH) | (F.col("n_bytes_stored") > spec.TEXT_WIDTH))


def constraint_violations(spark: SparkSession, tables_dir: str, process_date: str = D, mode: str = "chars") -> DataFrame:
    """NOT NULL and width violations of batch D's new rows as a reload would write them."""
    base = int(read_loaded(spark, tables_dir).agg(F.max("id")).collect()[0][0] or 0)
    clean = batches.clean_batch(read_analyses(spark, tables_dir), process_date)
    return quality.constraint_violations(target_jobs.with_new_ids(clean, base), mode)


# -- statistics -------------------------------------------------------------------------
def approx_speed_quantiles(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Approximate speed quantiles of every weekly batch."""
    return stats.approx_speed_quantiles(read_analyses(spark, tables_dir), first, last)


def approx_distinct_cmes(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Approximate number of distinct CMEs in every weekly batch."""
    return stats.approx_distinct_cmes(read_analyses(spark, tables_dir), first, last)


def rolling_year_profile(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Rows, speed quantiles and distinct CMEs of the last 52 weekly batches at every process
    date, from one stored summary per batch."""
    summaries = stats.summary_table(spark, _new_name("batch_summaries"), new_work_dir(spark, "batch-summaries"))
    stats.store_summaries(batches.weekly_clean_batches(read_analyses(spark, tables_dir), first, last), summaries, first, last)
    return stats.rolling_profile(summaries.read(), first, last)


def catalog_speed_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the speeds of each two catalogs differ over the CMEs that both measured."""
    return storms.catalog_speed_bias(read_analyses(spark, tables_dir))


def heavy_cme_ids(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """CME ids carried by at least ``min_share`` of all landed analyses."""
    return stats.heavy_cme_ids(read_analyses(spark, tables_dir), min_share)


# -- the accumulated target -------------------------------------------------------------
def select_target(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The loaded table, read by its name with plain SQL."""
    return spark.sql(f"SELECT * FROM {_target(spark, tables_dir, name).name}")


def ensure_target_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after creating it if missing; an existing target is left as it is."""
    t = _target(spark, tables_dir)
    t.ensure()
    return t.read()


def partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target stored partitioned by process date and read back unchanged."""
    return _target(spark, tables_dir).read()


def read_batches(spark: SparkSession, tables_dir: str, first: str = "2019-06-30", last: str = "2019-07-28") -> DataFrame:
    """Stored batches whose date lies in ``[first, last]``, reading only their partitions."""
    return _target(spark, tables_dir).read_batches(first, last)


def delete_batch(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """The target after removing batch ``process_date``."""
    t = _target(spark, tables_dir)
    t.clear_batch(process_date)
    return t.read()


def append_batch(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """The target after appending the clean batch of ``process_date`` under new ids."""
    t = _target(spark, tables_dir)
    target_jobs.append_batch(t, batches.clean_batch(read_analyses(spark, tables_dir), process_date))
    return t.read()


def reload_batch(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """The target after replacing batch ``process_date`` with its freshly cleaned batch."""
    t = _target(spark, tables_dir)
    target_jobs.reload_batch(t, batches.clean_batch(read_analyses(spark, tables_dir), process_date), process_date)
    return t.read()


def backfill_reload(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """The target after replacing every weekly batch of ``[first, last]`` in one job."""
    t = _target(spark, tables_dir)
    clean = batches.weekly_clean_batches(read_analyses(spark, tables_dir), first, last)
    target_jobs.backfill_reload(t, clean, first, last)
    return t.read()


def refresh_new_arrivals(
    spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST, since: str = "2025-01-01T00:00"
) -> DataFrame:
    """The target after replacing the weekly batches that analyses landed since ``since`` change."""
    t = _target(spark, tables_dir)
    target_jobs.refresh_new_arrivals(t, read_analyses(spark, tables_dir), first, last, since)
    return t.read()


def repair_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after repairing batch keys, double loads and event dates."""
    t = _target(spark, tables_dir)
    target_jobs.repair_target(t, new_work_dir(spark, "target-quarantine"))
    return t.read()


def restart_backfill(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST, job_location: str | None = None) -> DataFrame:
    """backfill_reload run as a resumable job that records its progress in ``job_location``,
    by default a new folder."""
    t = _target(spark, tables_dir)
    restart.restart_backfill(read_analyses(spark, tables_dir), t, first, last, job_location or new_work_dir(spark, "restart-backfill"))
    return t.read()


def upsert_batch(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """The target after merging the clean batch of ``process_date`` into its stored batch."""
    t = _target(spark, tables_dir)
    target_jobs.upsert_batch(t, batches.clean_batch(read_analyses(spark, tables_dir), process_date), process_date)
    return t.read()


def normalize_batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after rewriting unpadded batch keys as ``yyyy-MM-dd``."""
    t = _target(spark, tables_dir)
    target_jobs.normalize_batch_keys(t)
    return t.read()


def batch_diff(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """How reloading ``process_date`` would change its stored batch, event by event."""
    clean = batches.clean_batch(read_analyses(spark, tables_dir), process_date)
    return target_jobs.batch_diff(read_loaded(spark, tables_dir), clean, process_date)


def assign_ids(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Dense ids for every new weekly clean row, above the largest stored id."""
    clean = batches.weekly_clean_batches(read_analyses(spark, tables_dir), first, last)
    return target_jobs.assign_ids(read_loaded(spark, tables_dir), clean)


def boundary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events that sit in more than one batch."""
    return target_jobs.boundary_overlap(read_loaded(spark, tables_dir))


def cme_batch_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first and last stored batch that holds each CME, and how many batches do."""
    return target_jobs.cme_batch_span(read_loaded(spark, tables_dir))


def earth_arrival_periods(spark: SparkSession, tables_dir: str, gap_hours: int = 24) -> DataFrame:
    """Periods in which stored events reach Earth, joined when at most ``gap_hours`` apart."""
    return storms.arrival_periods(storms.earth_arrivals(read_loaded(spark, tables_dir)), dt.timedelta(hours=gap_hours))


def distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current stored row per event: latest batch, then highest id."""
    return target_jobs.distinct_events(read_loaded(spark, tables_dir))


def target_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each check of the stored target, zeros included."""
    return target_jobs.target_audit(read_loaded(spark, tables_dir))


def missing_batches(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Weekly dates with no batch stored under their ``yyyy-MM-dd`` text."""
    return target_jobs.missing_batches(read_loaded(spark, tables_dir), first, last)


# -- the feed ---------------------------------------------------------------------------
def resolve_process_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run request's validated process date and its window."""
    return feed.resolve_process_date(read_run_requests(spark, tables_dir))


def feed_request_urls(spark: SparkSession, tables_dir: str, endpoint: str = spec.DEFAULT_ENDPOINT) -> DataFrame:
    """The feed request URL of every valid run request."""
    return feed.feed_request_urls(read_run_requests(spark, tables_dir), endpoint)


def feed_scan(spark: SparkSession, tables_dir: str, endpoint: str = spec.DEFAULT_ENDPOINT) -> DataFrame:
    """Send the request of every valid run request and collect the responses.  Without a
    network the answers are replayed from the recorded responses."""
    requests = feed.feed_request_urls(read_run_requests(spark, tables_dir), endpoint).withColumnRenamed("run_id", "request_id")
    return http.replay_responses(requests, read_responses(spark, tables_dir))


def response_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each recorded response may be read, and why not."""
    return feed.response_gate(read_responses(spark, tables_dir))


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per record of every accepted response."""
    return feed.json_records(read_responses(spark, tables_dir))


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required-field and time checks of every accepted response."""
    return feed.enforce_schema(read_responses(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names and value kinds found in accepted records, against the declared schema."""
    return feed.schema_drift_report(read_responses(spark, tables_dir))


def latest_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch a run would use for each process date, and how often the date was fetched."""
    return feed.latest_fetch(read_responses(spark, tables_dir))


def run_status(spark: SparkSession, tables_dir: str, runs_location: str | None = None) -> DataFrame:
    """Run status of every fetch, appended to a runs table."""
    location = runs_location or new_work_dir(spark, "runs")
    append_rows(feed_jobs.run_status(read_responses(spark, tables_dir)), location, RUNS_SCHEMA)
    return read_rows(spark, location, RUNS_SCHEMA)


def failed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process dates whose latest fetch cannot be loaded, with the reason."""
    return feed_jobs.failed_dates(read_responses(spark, tables_dir))


def feed_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every successful fetch surviving each cleaning stage."""
    return feed_jobs.feed_stage_counts(read_responses(spark, tables_dir))


def weekly_feed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean batch of every process date whose latest fetch succeeds."""
    return feed_jobs.feed_batches(read_responses(spark, tables_dir))


def feed_backfill_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after loading every successfully fetched week in one job."""
    t = _target(spark, tables_dir)
    feed_jobs.feed_backfill_reload(read_responses(spark, tables_dir), t, new_work_dir(spark, "runs"))
    return t.read()


def weekly_cme_etl(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """The target after the weekly job for ``process_date`` ran from the recorded responses."""
    t = _target(spark, tables_dir)
    feed_jobs.weekly_cme_etl(
        read_responses(spark, tables_dir),
        read_rules(spark, tables_dir),
        t,
        process_date,
        new_work_dir(spark, "runs"),
        new_work_dir(spark, "alerts"),
    )
    return t.read()


def fetch_weekly_load(spark: SparkSession, tables_dir: str, process_date: str = D) -> DataFrame:
    """The target after requesting the week of ``process_date`` and loading the answer.
    Without a network the recorded responses answer."""
    t = _target(spark, tables_dir)
    feed_jobs.fetch_and_load(
        read_rules(spark, tables_dir),
        t,
        process_date,
        *(new_work_dir(spark, place) for place in ("responses", "runs", "alerts")),
        fetch=lambda requests: http.replay_responses(requests, read_responses(spark, tables_dir)),
    )
    return t.read()


def replay_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target after applying every run request in order."""
    t = _target(spark, tables_dir)
    replay.replay_run_requests(read_run_requests(spark, tables_dir), read_analyses(spark, tables_dir), t, new_work_dir(spark, "runs"))
    return t.read()


# -- streams ----------------------------------------------------------------------------
def _analyses_stream(spark: SparkSession, tables_dir: str):
    return stream_table(spark, tables_dir, "cme_analyses")


def stream_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly clean batches kept current while landed analyses stream in."""
    table = streams.clean_table(spark, _new_name("clean_batches"), new_work_dir(spark, "stream-clean"))
    streams.start_clean_load(_analyses_stream(spark, tables_dir), table, new_work_dir(spark, "stream-clean-ckpt")).awaitTermination()
    return streams.read_clean(table)


def stream_threshold_counts(spark: SparkSession, tables_dir: str, profile: str = spec.DEFAULT_PROFILE) -> DataFrame:
    """Running alert counts per weekly batch and rule while analyses stream in."""
    rules = quality.load_profile(read_rules(spark, tables_dir), profile)
    table = streams.clean_table(spark, _new_name("clean_batches"), new_work_dir(spark, "stream-batches"))
    counts = streams.counts_table(spark, _new_name("rule_counts"), new_work_dir(spark, "stream-counts"))
    checkpoint = new_work_dir(spark, "stream-counts-ckpt")
    streams.start_clean_load(_analyses_stream(spark, tables_dir), table, checkpoint, rules=rules, counts=counts).awaitTermination()
    return streams.read_counts(counts)


def stream_dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed stream deduplicated by event-time text."""
    out, ckpt = new_work_dir(spark, "stream-dedup"), new_work_dir(spark, "stream-dedup-ckpt")
    streams.start_dedup_by_key(_analyses_stream(spark, tables_dir), out, ckpt).awaitTermination()
    return streams.read_dedup(spark, out)


def stream_late_analyses(spark: SparkSession, tables_dir: str, delay_days: int = 14) -> DataFrame:
    """Streamed analyses that arrive behind the event-time watermark."""
    out, state, ckpt = (new_work_dir(spark, n) for n in ("stream-late", "stream-late-state", "stream-late-ckpt"))
    streams.start_late_analyses(_analyses_stream(spark, tables_dir), out, state, ckpt, delay_days).awaitTermination()
    return streams.read_late(spark, out)


def stream_feed_load(spark: SparkSession, tables_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """The target after following the feed week by week.  Without a network the recorded
    responses answer."""
    t = _target(spark, tables_dir)
    recorded = read_responses(spark, tables_dir)
    places = (new_work_dir(spark, place) for place in ("stream-feed", "stream-feed-ckpt"))
    start_feed_load(t, first, last, *places, fetch=lambda requests: http.replay_responses(requests, recorded)).awaitTermination()
    return t.read()


def stream_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run status of every fetch as responses stream in."""
    out, ckpt = new_work_dir(spark, "stream-runs"), new_work_dir(spark, "stream-runs-ckpt")
    streams.start_run_status(stream_table(spark, tables_dir, "feed_responses"), out, ckpt).awaitTermination()
    return streams.read_runs(spark, out)
