"""Streaming jobs reach the batch results whatever the micro-batch sizes, and a restart
from the checkpoint neither loses nor repeats rows."""

import datetime as dt
import json
import os
import shutil
import time
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from obsload import jobs, spec
from obsload.plans import batches, feed_jobs
from obsload.operators import dedup, quality
from obsload.sources.tables import read_analyses, read_responses, read_rules
from obsload.sinks.target import TargetTable
from obsload.sources.http import fetch_feed
from obsload.streaming import feed_load
from obsload.streaming import jobs as streams
from tests.conftest import data_dir, new_name
from tests.helpers import analyses_df, analysis
from tests.rows import as_multiset, diff, duck_rows
from obsload.sql import expected_sql

N_FILES = 6


def land_in_order(df, order, staging, landing, n_files=N_FILES, only=None):
    """Write ``df`` as ``n_files`` files in ``order`` and land them one by one with
    increasing modification times; ``only`` lands a slice of them."""
    if not os.path.exists(staging):
        df.repartitionByRange(n_files, *order).sortWithinPartitions(*order).write.parquet(staging)
    parts = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    base = time.time() - 1000
    for i, p in enumerate(parts):
        if only is not None and i not in only:
            continue
        dst = os.path.join(landing, p)
        shutil.copy(os.path.join(staging, p), dst)
        os.utime(dst, (base + i, base + i))


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_clean_load_and_counts_match_batch_after_restart(spark, tables, scratch_dir):
    a = read_analyses(spark, tables)
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "landing")
    out, counts = streams.clean_table(spark, new_name(), os.path.join(scratch_dir, "out")), streams.counts_table(spark, new_name(), os.path.join(scratch_dir, "counts"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    rules = quality.load_profile(read_rules(spark, tables))
    for part in (range(0, 3), range(3, N_FILES)):
        land_in_order(a, ["landed_at", "src_seq"], staging, landing, only=part)
        stream = streams.read_stream(spark, landing, spec.ANALYSES_SCHEMA, max_files_per_trigger=1)
        query = streams.start_clean_load(stream, out, ckpt, rules=rules, counts=counts)
        query.awaitTermination()
        assert len(query.recentProgress) >= 3 and not any(p.stateOperators for p in query.recentProgress)
    got = as_multiset(streams.read_clean(out).collect())
    want = as_multiset(batches.weekly_clean_batches(a).collect())
    assert got == want, diff(got, want)
    cols, rows = duck_rows(expected_sql("stream_threshold_counts"), tables)
    got_counts = as_multiset(streams.read_counts(counts).collect())
    assert got_counts == as_multiset(rows), diff(got_counts, as_multiset(rows))


def test_earlier_row_that_lands_late_wins(spark, scratch_dir):
    """Rows of one event time land in separate micro-batches, the lowest ``src_seq`` in between."""
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table = streams.clean_table(spark, new_name(), os.path.join(scratch_dir, "out"))
    for number, seq in enumerate([5, 3, 8, 3]):
        rows = analyses_df(spark, [analysis(src_seq=seq, speed=600.0 + seq)])
        rows.coalesce(1).write.mode("append").parquet(landing)
        stream = streams.read_stream(spark, landing, spec.ANALYSES_SCHEMA)
        streams.start_clean_load(stream, table, os.path.join(scratch_dir, "ckpt")).awaitTermination()
        assert [r.speed for r in table.read().collect()] == [605.0 if number == 0 else 603.0]


def test_redelivered_rows_change_nothing(spark, tables, scratch_dir):
    a = read_analyses(spark, tables)
    landing = os.path.join(scratch_dir, "landing")
    land_in_order(a, ["landed_at", "src_seq"], os.path.join(scratch_dir, "s1"), landing)
    # The same rows land a second time as new files.
    land_in_order(a, ["landed_at", "src_seq"], os.path.join(scratch_dir, "s2"), landing)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    stream = streams.read_stream(spark, landing, spec.ANALYSES_SCHEMA, max_files_per_trigger=2)
    streams.start_dedup_by_key(stream, out, ckpt).awaitTermination()
    got = as_multiset(streams.read_dedup(spark, out).collect())
    want = as_multiset(dedup.dedup_by_key(a.where("time21_5 IS NOT NULL")).collect())
    assert got == want, diff(got, want)


def test_analyses_stored_as_a_folder_of_files(spark, scratch_dir):
    rows = [analysis(src_seq=2), analysis(src_seq=1), analysis(src_seq=3, time21_5="2024-01-11T00:00Z")]
    analyses_df(spark, rows).repartition(3).write.parquet(os.path.join(scratch_dir, "cme_analyses.parquet"))
    assert sorted(r.src_seq for r in jobs.stream_dedup_by_key(spark, scratch_dir).collect()) == [1, 3]
    assert sorted(r.datetime_event for r in jobs.stream_clean_load(spark, scratch_dir).collect()) == ["2024-01-10T03:07Z", "2024-01-11T00:00Z"]


def test_missing_table_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND.*cme_analyses"):
        jobs.stream_clean_load(spark, scratch_dir)


def test_late_analyses_match_sql_over_many_batches(spark, tables, scratch_dir):
    a = read_analyses(spark, tables)
    landing = os.path.join(scratch_dir, "landing")
    land_in_order(a, ["landed_at", "src_seq"], os.path.join(scratch_dir, "staging"), landing)
    out, state, ckpt = (os.path.join(scratch_dir, n) for n in ("late", "state", "ckpt"))
    stream = streams.read_stream(spark, landing, spec.ANALYSES_SCHEMA, max_files_per_trigger=1)
    streams.start_late_analyses(stream, out, state, ckpt, 14).awaitTermination()
    got = as_multiset(streams.read_late(spark, out).collect())
    cols, rows = duck_rows(expected_sql("stream_late_analyses"), tables)
    assert got == as_multiset(rows), diff(got, as_multiset(rows))


def test_late_analyses_of_a_folder_of_files(spark, scratch_dir):
    first, second = analysis(), analysis(src_seq=2, landed_at=dt.datetime(2024, 1, 12), time21_5="2023-12-01T00:00Z")
    analyses_df(spark, [first, second]).repartition(2).write.parquet(os.path.join(scratch_dir, "cme_analyses.parquet"))
    late = jobs.stream_late_analyses(spark, scratch_dir).collect()
    assert [(r.src_seq, r.watermark) for r in late] == [(2, dt.datetime(2023, 12, 27, 3, 7))]


def test_run_status_stream_matches_batch(spark, tables, scratch_dir):
    r = read_responses(spark, tables)
    landing = os.path.join(scratch_dir, "landing")
    land_in_order(r, ["fetched_at", "fetch_id"], os.path.join(scratch_dir, "staging"), landing, n_files=4)
    out, ckpt = os.path.join(scratch_dir, "runs"), os.path.join(scratch_dir, "ckpt")
    stream = streams.read_stream(spark, landing, spec.RESPONSES_SCHEMA, max_files_per_trigger=1)
    streams.start_run_status(stream, out, ckpt).awaitTermination()
    got = as_multiset(streams.read_runs(spark, out).collect())
    want = as_multiset(feed_jobs.run_status(r).collect())
    assert got == want, diff(got, want)


def test_run_status_of_a_folder_of_files(spark, scratch_dir):
    # Made-up responses: one empty but valid, one refused.
    at = dt.datetime(2024, 1, 15, 1, 0)
    rows = [(1, "2024-01-14", "https://example.invalid/feed", 200, at, "[]"), (2, "2024-01-21", "https://example.invalid/feed", 503, at, "busy")]
    spark.createDataFrame(rows, spec.RESPONSES_SCHEMA).repartition(2).write.parquet(os.path.join(scratch_dir, "feed_responses.parquet"))
    runs = jobs.stream_run_status(spark, scratch_dir).collect()
    assert sorted((r.fetch_id, r.status, r.n_loaded) for r in runs) == [(1, "ok", 0), (2, "error", None)]


def test_feed_stream_requests_each_week_once(spark, scratch_dir, monkeypatch):
    """Weeks come in two runs, the first of which stops before its batches are published."""
    # Made-up answers: an analysis for every week but one.
    record = {"type": "C", "catalog": "A", "note": "n", "link": "l", "isMostAccurate": True, "associatedCMEID": "x"}
    record |= {"latitude": 1.0, "longitude": 1.0, "halfAngle": 40.0, "speed": 600.0}
    asked = os.path.join(scratch_dir, "asked")

    def transport(url):
        end = url.split("endDate=")[1][:10]
        with open(asked, "a") as log:
            log.write(end + "\n")
        return (503, "busy") if end == "2019-07-14" else (200, json.dumps([record | {"time21_5": f"{end}T00:00Z"}]))

    t = TargetTable(spark, new_name(), os.path.join(scratch_dir, "target")).ensure()
    run = lambda last: feed_load.start_feed_load(
        t, "2019-06-30", last, os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "ckpt"), fetch=partial(fetch_feed, transport=transport)
    ).awaitTermination()
    with monkeypatch.context() as stopped:
        stopped.setattr(TargetTable, "_publish", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run("2019-07-14")
    assert t.read().count() == 0
    for last in ("2019-07-14", "2019-07-28", "2019-07-28"):
        run(last)
    assert sorted((r.process_date, r.id) for r in t.read().collect()) == [("2019-06-30", 1), ("2019-07-07", 2), ("2019-07-21", 3), ("2019-07-28", 4)]
    assert sorted(open(asked).read().split()) == ["2019-06-30", "2019-07-07", "2019-07-14", "2019-07-21", "2019-07-28"]
    runs = spark.read.parquet(os.path.join(scratch_dir, "feed", "runs"))
    assert sorted(r.status for r in runs.collect()) == ["error", "ok", "ok", "ok", "ok"]
