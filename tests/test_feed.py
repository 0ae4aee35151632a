"""Feed responses: the gate, record decoding, the weekly run, fetching and landed files.

Every response body and URL below is made up for the test."""

import datetime as dt
import os
from functools import partial

from pyspark.sql import functions as F

from obsload import spec
from obsload.plans import feed_jobs
from obsload.sinks.side_tables import ALERTS_SCHEMA, RUNS_SCHEMA, read_rows
from obsload.sinks.target import TargetTable, import_target
from obsload.sources import feed, http
from obsload.sources.landed import load_landed_json
from obsload.sources.tables import read_loaded, read_rules
from tests.conftest import data_dir, new_name
from tests.rows import as_multiset

RECORD = (
    '{"time21_5": "2024-01-10T03:07Z", "type": "C", "catalog": "CAT_A", "note": "ok", '
    '"link": "https://example.invalid/a/1", "isMostAccurate": true, "associatedCMEID": "CME-1", '
    '"latitude": 12.0, "longitude": -45.0, "halfAngle": 35.0, "speed": 650'
)


def responses(spark, rows):
    at = dt.datetime(2024, 1, 15, 1, 0)
    return spark.createDataFrame(
        [(i, pd, "https://example.invalid/feed", st, at + dt.timedelta(minutes=i), body) for i, (pd, st, body) in enumerate(rows)],
        spec.RESPONSES_SCHEMA,
    )


def test_gate_reasons(spark):
    df = responses(
        spark,
        [
            ("2024-01-14", 200, "[" + RECORD + "}]"),
            ("2024-01-14", 200, "[]"),
            ("2024-01-14", None, None),
            ("2024-01-14", 503, "<html>busy</html>"),
            ("2024-01-14", 200, "  \n"),
            ("2024-01-14", 200, "[" + RECORD),
            ("2024-01-14", 200, RECORD + "}"),
            ("2024-01-14", 200, "[1, 2]"),
            ("2024-01-14", 200, "<html>oops</html>"),
            ("2024-01-14", 200, "[null]"),
            ("2024-01-14", 200, "[" + RECORD + "}, 5]"),
        ],
    )
    got = [(r["ok"], r["reason"]) for r in feed.response_gate(df).orderBy("fetch_id").collect()]
    assert got == [
        (True, None),
        (True, None),
        (False, "no_response"),
        (False, "http_503"),
        (False, "empty_body"),
        (False, "malformed_json"),
        (False, "not_array"),
        (False, "not_array"),
        (False, "malformed_json"),
        (False, "not_array"),
        (False, "not_array"),
    ]


def test_records_keep_json_meaning(spark):
    body = (
        "[" + RECORD + ', "extra": 1},'
        '{"time21_5": " 2024-01-10T03:08Z", "type": "S", "note": "caf\\u00e9", "isMostAccurate": false, '
        '"latitude": NaN, "longitude": 1, "halfAngle": null, "speed": 700.5}]'
    )
    rows = feed.json_records(responses(spark, [("2024-1-14", 200, body)])).orderBy("src_seq").collect()
    assert [r["src_seq"] for r in rows] == [1, 2]
    first, second = rows
    assert first["process_date"] == "2024-01-14" and first["speed"] == 650.0 and first["isMostAccurate"] is True
    assert second["time21_5"] == " 2024-01-10T03:08Z" and second["note"] == "café"
    assert second["catalog"] is None and second["halfAngle"] is None and second["latitude"] != second["latitude"]


def test_enforce_schema_counts(spark):
    body = "[" + RECORD + '}, {"type": "C"}, ' + RECORD.replace("03:07Z", "03:07:09Z") + "}]"
    row = feed.enforce_schema(responses(spark, [("2024-01-14", 200, body)])).collect()[0]
    assert (row["n_records"], row["n_missing_required"], row["n_unparsed_time"], row["accepted"]) == (3, 1, 1, False)


def test_weekly_run_failure_leaves_target(spark, scratch_dir):
    tables = data_dir("sf0.001")
    t = import_target(spark, read_loaded(spark, tables), new_name(), os.path.join(scratch_dir, "target"))
    before = as_multiset(t.read().collect())
    bad = responses(spark, [("2019-07-14", 200, "[" + RECORD.replace('"speed": 650', '"speed": null') + "}]")])
    runs, alerts = os.path.join(scratch_dir, "runs"), os.path.join(scratch_dir, "alerts")
    summary = feed_jobs.weekly_cme_etl(bad, read_rules(spark, tables), t, "2019-07-14", runs, alerts)
    assert summary["status"] == "error" and summary["reason"] == "missing_required"
    assert as_multiset(t.read().collect()) == before
    run = read_rows(spark, runs, RUNS_SCHEMA).collect()
    assert [(r["status"], r["subject"]) for r in run] == [("error", "[ERROR] CME ETL")]


def test_weekly_run_success_loads_and_alerts(spark, scratch_dir):
    tables = data_dir("sf0.001")
    t = import_target(spark, read_loaded(spark, tables), new_name(), os.path.join(scratch_dir, "target"))
    fast = RECORD.replace("2024-01-10T03:07Z", "2019-07-10T03:07Z").replace('"speed": 650', '"speed": 1500')
    good = responses(spark, [("2019-07-14", 200, "[" + fast + "}]"), ("2019-7-14", 503, "busy")])
    runs, alerts = os.path.join(scratch_dir, "runs"), os.path.join(scratch_dir, "alerts")
    summary = feed_jobs.weekly_cme_etl(good.where(F.col("fetch_id") == 0), read_rules(spark, tables), t, "2019-07-14", runs, alerts)
    assert summary == {"status": "ok", "fetch_id": 0, "reason": None, "n_loaded": 1}
    batch = t.read().where(F.col("process_date") == "2019-07-14").collect()
    assert [(r["datetime_event"], r["date_event"], r["time_event"]) for r in batch] == [("2019-07-10T03:07Z", "2019-07-10", "03:07:00")]
    alert = read_rows(spark, alerts, ALERTS_SCHEMA).collect()
    assert [(r["rule"], r["body"]) for r in alert] == [("max_speed", "Max speed of 1000 exceeded for 1 record(s)")]


def test_fetch_uses_transport_and_never_stores_the_key(spark):
    seen = []

    def transport(url):
        seen.append(url)
        return (200, "[]") if "2024-01-14" in url else (503, "busy")

    reqs = spark.createDataFrame(
        [(1, "2024-01-14", "https://example.invalid/feed?endDate=2024-01-14"), (2, "2024-01-21", "https://example.invalid/feed?endDate=2024-01-21")],
        "request_id bigint, process_date string, url string",
    )
    # Local mode runs the tasks in this process's workers, so the transport is pickled.
    out = http.fetch_feed(reqs, transport=transport, api_key="made-up-key").orderBy("request_id").collect()
    assert [(r["status"], r["body"]) for r in out] == [(200, "[]"), (503, "busy")]
    assert all("made-up-key" not in r["url"] for r in out)


def test_landed_files_quarantine_unreadable(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landed")
    os.makedirs(folder)
    files = {"101.json": "[" + RECORD + "}]", "102.json": "", "103.json": "[" + RECORD, "104.json": RECORD + "}"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    quarantine = os.path.join(scratch_dir, "quarantine")
    expected = spark.createDataFrame([(101,), (102,), (103,), (104,)], "fetch_id bigint")
    rows = load_landed_json(spark, folder, quarantine, expected).collect()
    assert [(r["fetch_id"], r["src_seq"], r["speed"]) for r in rows] == [(101, 1, 650.0)]
    q = spark.read.parquet(quarantine).orderBy("fetch_id").collect()
    assert [(r["fetch_id"], r["reason"]) for r in q] == [(102, "empty_body"), (103, "malformed_json"), (104, "not_array")]


def test_feed_scan_replays_latest_recording_per_url(spark):
    from obsload import jobs
    from obsload.sources.tables import read_run_requests

    tables = data_dir("sf0.01")
    got = {r["request_id"]: (r["status"], r["body"]) for r in jobs.feed_scan(spark, tables).collect()}
    recorded = {}
    for r in read_responses_rows(spark, tables):
        best = recorded.get(r["url"])
        if best is None or (r["fetched_at"], r["fetch_id"]) > (best["fetched_at"], best["fetch_id"]):
            recorded[r["url"]] = r
    urls = {r["run_id"]: r["url"] for r in feed.feed_request_urls(read_run_requests(spark, tables)).collect()}
    assert set(got) == set(urls)
    for rid, url in urls.items():
        rec = recorded.get(url)
        assert got[rid] == ((rec["status"], rec["body"]) if rec else (None, None))


def read_responses_rows(spark, tables):
    from obsload.sources.tables import read_responses

    return read_responses(spark, tables).collect()


def test_feed_data_source_reads_one_partition_per_window(spark):
    from obsload.sources.feed_source import feed_data_source

    # Made-up answers: a body for one window, an error for the other.
    def transport(url):
        return (200, "[]") if "endDate=2019-07-14" in url else (429, "slow down")

    spark.dataSource.register(feed_data_source(transport, api_key="made-up-key", name="cme_feed_test"))
    df = spark.read.format("cme_feed_test").option("dates", "2019-07-14,2019-7-21").load()
    rows = sorted(df.collect(), key=lambda r: r["process_date"])
    assert [(r["process_date"], r["status"], r["body"]) for r in rows] == [("2019-07-14", 200, "[]"), ("2019-07-21", 429, "slow down")]
    assert rows[0]["url"].endswith("startDate=2019-07-07&endDate=2019-07-14&mostAccurateOnly=true&speed=500&halfAngle=30&catalog=ALL")
    assert all("made-up-key" not in r["url"] for r in rows)
    assert df.rdd.getNumPartitions() == 2


def test_weekly_run_on_empty_array_succeeds_and_empties_the_batch(spark, scratch_dir):
    tables = data_dir("sf0.001")
    t = import_target(spark, read_loaded(spark, tables), new_name(), os.path.join(scratch_dir, "target"))
    runs, alerts = os.path.join(scratch_dir, "runs"), os.path.join(scratch_dir, "alerts")
    summary = feed_jobs.weekly_cme_etl(responses(spark, [("2019-07-14", 200, "[]")]), read_rules(spark, tables), t, "2019-07-14", runs, alerts)
    assert summary == {"status": "ok", "fetch_id": 0, "reason": None, "n_loaded": 0}
    assert t.read().where(F.col("process_date") == "2019-07-14").count() == 0
    assert read_rows(spark, alerts, ALERTS_SCHEMA).count() == 0


def test_fetched_week_reaches_the_target(spark, scratch_dir):
    # Made-up answers: one record for the requested week, nothing usable for another.
    def transport(url):
        known = "startDate=2019-07-07&endDate=2019-07-14&mostAccurateOnly=true" in url and url.endswith("&api_key=made-up-key")
        return (200, "[" + RECORD.replace("2024-01-10T03:07Z", "2019-07-10T03:07Z") + "}]") if known else (503, "busy")

    t = TargetTable(spark, new_name(), os.path.join(scratch_dir, "target")).ensure()
    places = [os.path.join(scratch_dir, n) for n in ("responses", "runs", "alerts")]
    rules = read_rules(spark, data_dir("sf0.001"))
    for date, status, reason in [("2019-07-14", "ok", None), ("2019-07-21", "error", "http_503")]:
        done = feed_jobs.fetch_and_load(rules, t, date, *places, fetch=partial(http.fetch_feed, transport=transport, api_key="made-up-key"))
        assert (done["status"], done["reason"]) == (status, reason)
    assert [(r.datetime_event, r.process_date, r.id) for r in t.read().collect()] == [("2019-07-10T03:07Z", "2019-07-14", 1)]
    assert sorted(r.fetch_id for r in spark.read.parquet(places[0]).collect()) == [1, 2]
    assert spark.read.parquet(places[1]).count() == 2


def test_missing_weeks_are_caught_up_apart(spark, scratch_dir):
    # Made-up answers: the second week fails, and the connection for the third one breaks.
    def transport(url):
        if "endDate=2019-07-14" in url:
            return 503, "busy"
        if "endDate=2019-07-21" in url:
            raise ConnectionResetError
        return 200, "[" + ", ".join(RECORD.replace("2024-01-10", day) + "}" for day in ("2019-07-03", "2019-07-24")) + "]"

    t = TargetTable(spark, new_name(), os.path.join(scratch_dir, "target")).ensure()
    stored = spark.createDataFrame([("2019-06-30T00:00Z", 7, "2019-6-30")], "datetime_event string, id long, process_date string")
    t.append(stored.select(*[F.col(c) if c in stored.columns else F.lit(None).alias(c) for c in t.columns]), validate=False)
    places = [os.path.join(scratch_dir, n) for n in ("responses", "runs")]
    for runs in (4, 6):
        feed_jobs.catch_up_missing_weeks(t, "2019-06-30", "2019-07-28", *places, fetch=partial(http.fetch_feed, transport=transport))
        assert sorted((r.process_date, r.id) for r in t.read().collect()) == [("2019-07-07", 8), ("2019-07-28", 9), ("2019-6-30", 7)]
        assert spark.read.parquet(places[0]).count() == spark.read.parquet(places[1]).count() == runs
    failed = spark.read.parquet(places[1]).where("status = 'error'").groupBy("process_date").count().collect()
    assert sorted(map(tuple, failed)) == [("2019-07-14", 2), ("2019-07-21", 2)]


def test_filters_on_records_do_not_decode_again(spark):
    r = responses(spark, [("2019-07-14", 200, "[" + RECORD + "}]")])
    plan = feed.json_records(r).where("speed > 500 and latitude is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_malformed_body_fails_and_keeps_the_old_batch(spark, scratch_dir):
    tables = data_dir("sf0.001")
    t = import_target(spark, read_loaded(spark, tables), new_name(), os.path.join(scratch_dir, "target"))
    before = as_multiset(t.read().collect())
    runs, alerts = os.path.join(scratch_dir, "runs"), os.path.join(scratch_dir, "alerts")
    summary = feed_jobs.weekly_cme_etl(responses(spark, [("2019-07-14", 200, "[" + RECORD)]), read_rules(spark, tables), t, "2019-07-14", runs, alerts)
    assert summary["reason"] == "malformed_json"
    assert as_multiset(t.read().collect()) == before


def test_fetched_responses_are_stored_once_and_decode(spark, scratch_dir):
    from obsload.sources.feed_source import feed_data_source
    from obsload.sources.http import store_responses

    calls = []

    # Made-up answers: one record for every window.
    def transport(url):
        calls.append(url)
        return 200, "[" + RECORD.replace("2024-01-10T03:07Z", "2019-07-10T03:07Z") + "}]"

    spark.dataSource.register(feed_data_source(transport, name="cme_feed_store_test"))
    fetched = spark.read.format("cme_feed_store_test").option("dates", "2019-07-14,2019-07-21").load()
    location = os.path.join(scratch_dir, "responses")
    stored = store_responses(fetched, location)
    again = store_responses(fetched, location)
    ids = sorted(r[0] for r in spark.read.parquet(location).select("fetch_id").collect())
    assert ids == [1, 2, 3, 4] and stored.count() == 2 and again.count() == 2
    records = feed.json_records(stored).collect()
    assert sorted(r["process_date"] for r in records) == ["2019-07-14", "2019-07-21"]


def test_decoding_does_not_depend_on_spreading(spark):
    from obsload.sources.tables import read_responses

    r = read_responses(spark, data_dir("sf0.01")).coalesce(1)
    spread = feed.spread_bodies(r)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    a = as_multiset(feed.json_records(r, spread=False).collect())
    b = as_multiset(feed.json_records(r).collect())
    assert a == b and sum(a.values()) > 0


def test_drift_report_reads_kinds_of_top_level_values(spark):
    body = '[{"extra": {"speed": 5}, "speed": 5.5, "latitude": 7}, {"speed": 6, "latitude": null, "link": "8"}, {"speed": 5.0, "halfAngle": 3e1}]'
    responses = spark.createDataFrame([(1, "2019-07-14", 200, body)], "fetch_id long, process_date string, status int, body string")
    found = {r["field"]: (r["declared"], r["n_present"], r["n_null"], r["n_integer"]) for r in feed.schema_drift_report(responses).collect()}
    assert found["speed"] == (True, 3, 0, 1) and found["extra"] == (False, 1, 2, 0)
    assert found["latitude"] == (True, 2, 2, 1) and found["halfAngle"] == (True, 1, 2, 0)
    assert found["link"] == (True, 1, 2, 0) and found["note"] == (True, 0, 3, 0)
