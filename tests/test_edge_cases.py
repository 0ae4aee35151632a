"""Results written out by hand for inputs that are easy to get wrong."""

import datetime as dt

import pytest

from obsload import spec
from obsload.plans.batches import late_arrivals
from obsload.plans.stats import distinct_cmes
from obsload.sources.feed import response_gate

BODIES = {
    '[{"a": 1}]': None,
    ' [{"a": NaN}, {}] ': None,
    "[]": None,
    '[{"a":1}] junk]': "malformed_json",
    '[{"a":1}][{"b":2}]': "malformed_json",
    '[{"a":1}],[{"b":2}]': "malformed_json",
    "[] []": "malformed_json",
    "[{'a': 1}]": "malformed_json",
    '{"a":1} junk': "malformed_json",
    '{"a":1}': "not_array",
    "[1]": "not_array",
}


def test_only_a_whole_json_array_passes_the_gate(spark):
    rows = [(i, "2019-07-14", 200, body) for i, body in enumerate(BODIES)]
    found = response_gate(spark.createDataFrame(rows, "fetch_id long, process_date string, status int, body string")).collect()
    assert {r["fetch_id"]: r["reason"] for r in found} == dict(enumerate(BODIES.values()))


@pytest.mark.parametrize("text", ["2019-007-14", "2019-0007-14", "2019-07-014", "19-07-14"])
def test_dates_with_too_many_digits_are_refused(text):
    with pytest.raises(ValueError):
        spec.as_date(text)


def test_late_days_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [(1, "2024-03-10T02:30Z", dt.datetime(2024, 3, 20, 2, 30))]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = late_arrivals(spark.createDataFrame(rows, "src_seq long, time21_5 string, landed_at timestamp_ntz")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["lag_days"] for r in found] == [10]


def test_distinct_estimates_hold_for_many_small_batches(spark):
    rows = [(str(batch), f"cme-{batch}-{i % n}") for batch in range(400) for n in [batch % 20 + 1] for i in range(2 * n)]
    found = distinct_cmes(spark.createDataFrame(rows, "process_date string, associatedCMEID string")).collect()
    assert all(abs(r["n_cmes_est"] - (int(r["process_date"]) % 20 + 1)) <= 0.05 * r["n_cmes_est"] for r in found)
