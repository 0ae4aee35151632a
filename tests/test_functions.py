"""Column functions: event-time parsing, process dates, weekly windows, limits."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from obsload.functions.rules import limit_value, python_limit
from obsload.functions.times import event_time_parts, parse_date_text, process_dates_for

TIMES = [
    ("2024-01-10T03:07Z", "2024-01-10", "03:07:00"),
    ("2024-1-10T3:7Z", "2024-01-10", "03:07:00"),
    ("2024-01-10T03:07:09Z", None, None),
    ("2024-02-30T03:07Z", None, None),
    ("2023-02-29T00:00Z", None, None),
    ("2024-02-29T23:59Z", "2024-02-29", "23:59:00"),
    ("2024-01-10T24:00Z", None, None),
    ("2024-01-10T03:60Z", None, None),
    ("2024-01-10 03:07Z", None, None),
    (" 2024-01-10T03:07Z", None, None),
    ("2024-01-10T03:07Z ", None, None),
    ("2024-01-10T03:07Z\n", None, None),
    ("24-01-10T03:07Z", None, None),
    ("2024-01-10T03:07", None, None),
    ("", None, None),
    (None, None, None),
]


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    p = event_time_parts("t")
    return [(r[0], r[1]) for r in df.select(p["date_event"], p["time_event"]).collect()]


def test_event_time_parsing(spark):
    assert _parse(spark, [t for t, _, _ in TIMES]) == [(d, h) for _, d, h in TIMES]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_ignores_session_zone_and_ansi(spark, zone, ansi):
    old_zone, old_ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        # 02:30 on 2024-03-10 does not exist in New York; the text is still a wall clock.
        assert _parse(spark, ["2024-03-10T02:30Z", "2024-02-30T01:00Z"]) == [("2024-03-10", "02:30:00"), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)


def test_parse_date_text(spark):
    texts = ["2019-07-14", "2019-7-14", "2021-02-29", "14/01/2024", "yesterday", "", " 2019-07-14 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_date_text("t").cast("string"), parse_date_text("t", trim=True).cast("string")).collect()
    assert [r[0] for r in got] == ["2019-07-14", "2019-07-14", None, None, None, None, None, None]
    assert [r[1] for r in got] == ["2019-07-14", "2019-07-14", None, None, None, None, "2019-07-14", None]


def _windows_brute_force(day, first, last):
    out, d = [], first
    while d <= last:
        if d - dt.timedelta(days=7) <= day <= d:
            out.append(d)
        d += dt.timedelta(days=7)
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(2015, 12, 1), max_value=dt.date(2026, 2, 1)), min_size=1, max_size=40))
def test_weekly_windows_match_brute_force(spark, days):
    first, last = dt.date(2016, 1, 3), dt.date(2025, 12, 21)
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [sorted(r[0]) for r in df.select(process_dates_for(F.col("d"), first, last)).collect()]
    assert got == [_windows_brute_force(d, first, last) for d in days]


def test_limit_values(spark):
    texts = ["1000", " 450 ", "30.1", "fast", "", None, "-5", ".5", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(limit_value("t")).collect()]
    assert got == [1000.0, 450.0, pytest.approx(30.100000381469727, abs=0), None, None, None, -5.0, 0.5, None]
    assert python_limit(" 450 ") == 450.0
    for bad in ["fast", None, "", "1e3"]:
        with pytest.raises(ValueError):
            python_limit(bad)


def _python_parse(text):
    """The rule in plain Python: exactly yyyy-M-dTH:mZ naming a real date and time."""
    import re

    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2})Z", text or "")
    if not m:
        return (None, None)
    y, mo, d, h, mi = (int(g) for g in m.groups())
    try:
        dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return (None, None)
    return (f"{y:04d}-{mo:02d}-{d:02d}", f"{h:02d}:{mi:02d}:00")


def _field(lo, hi):
    """A number in [lo, hi] written padded or unpadded, or a few random digits."""
    n = st.integers(lo, hi)
    return st.one_of(n.map(str), n.map(lambda v: f"{v:02d}"), st.text(alphabet="0123456789", min_size=0, max_size=3))


times = st.builds(
    lambda y, mo, d, h, mi, sep, end: f"{y}-{mo}-{d}{sep}{h}:{mi}{end}",
    st.one_of(st.integers(1999, 2030).map(str), st.text(alphabet="0123456789", min_size=3, max_size=5)),
    _field(0, 13),
    _field(0, 32),
    _field(0, 25),
    _field(0, 61),
    st.sampled_from(["T", "T", "T", " ", "t"]),
    st.sampled_from(["Z", "Z", "Z", "", "Z ", ":00Z"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(times, min_size=1, max_size=60))
def test_event_time_parsing_matches_the_rule(spark, texts):
    assert _parse(spark, texts) == [_python_parse(t) for t in texts]


def _python_date(text, trim):
    import re

    t = text.strip() if (trim and text is not None) else text
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t or "")
    if not m:
        return None
    try:
        return dt.date(*(int(g) for g in m.groups())).isoformat()
    except ValueError:
        return None


dates_text = st.builds(
    lambda pre, y, mo, d, post: f"{pre}{y}-{mo}-{d}{post}",
    st.sampled_from(["", "", "", " ", "\t"]),
    st.one_of(st.integers(1999, 2030).map(str), st.text(alphabet="0123456789", min_size=3, max_size=5)),
    _field(0, 13),
    _field(0, 32),
    st.sampled_from(["", "", "", " ", "x"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(dates_text, min_size=1, max_size=60))
def test_date_text_parsing_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_date_text("t").cast("string"), parse_date_text("t", trim=True).cast("string")).collect()
    assert [tuple(r) for r in got] == [(_python_date(t, False), _python_date(t, True)) for t in texts]


limits_text = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda v: f"{v:.3f}"),
    st.integers(-5000, 5000).map(lambda v: f" {v} "),
    st.text(alphabet="0123456789.+-e fast", min_size=0, max_size=6),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(limits_text, min_size=1, max_size=40))
def test_limit_parsing_agrees_in_spark_and_python(spark, texts):
    import numpy as np

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(limit_value("t")).collect()]
    for text, value in zip(texts, got):
        try:
            want = float(np.float32(python_limit(text)))
        except ValueError:
            want = None
        assert value == want, text
