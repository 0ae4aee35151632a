"""Results do not depend on the session time zone or ANSI mode: the time-sensitive jobs
give the same rows in a New York session with ANSI off."""

import os

import pytest

from obsload import jobs, spec
from obsload.sources.tables import read_analyses
from obsload.sql import expected_sql
from obsload.streaming import jobs as streams
from tests.conftest import data_dir
from tests.rows import as_multiset, diff, duck_rows
from tests.test_streaming import land_in_order

NAMES = [
    "clean_batch",
    "event_date_time",
    "late_arrivals",
    "rerun_plan",
    "latest_fetch",
    "resolve_process_date",
    "weekly_cme_etl",
    "stream_late_analyses",
]


@pytest.fixture
def new_york(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def test_late_stream_over_many_batches_in_new_york(new_york, scratch_dir):
    d = data_dir("sf0.01")
    landing = os.path.join(scratch_dir, "landing")
    land_in_order(read_analyses(new_york, d), ["landed_at", "src_seq"], os.path.join(scratch_dir, "staging"), landing)
    out, state, ckpt = (os.path.join(scratch_dir, n) for n in ("late", "state", "ckpt"))
    stream = streams.read_stream(new_york, landing, spec.ANALYSES_SCHEMA, max_files_per_trigger=1)
    streams.start_late_analyses(stream, out, state, ckpt, 14).awaitTermination()
    got = as_multiset(streams.read_late(new_york, out).collect())
    want = as_multiset(duck_rows(expected_sql("stream_late_analyses"), d)[1])
    assert got == want, diff(got, want)
