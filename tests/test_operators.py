"""Filters, deduplication, projections and id assignment on small made-up rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from obsload.operators import dedup, filters, project
from obsload.operators.ids import assign_dense_ids, running_aggregate, running_total
from obsload.plans.batches import clean_batch
from tests.helpers import analyses_df, analysis


def seqs(df):
    return sorted(r["src_seq"] for r in df.select("src_seq").collect())


def test_request_filters_drop_null_and_nan(spark):
    rows = [
        analysis(src_seq=1),
        analysis(src_seq=2, speed=float("nan")),
        analysis(src_seq=3, speed=None),
        analysis(src_seq=4, speed=500.0),
        analysis(src_seq=5, speed=499.9),
        analysis(src_seq=6, halfAngle=float("nan")),
        analysis(src_seq=7, halfAngle=30.0),
        analysis(src_seq=8, isMostAccurate=None),
        analysis(src_seq=9, isMostAccurate=False),
    ]
    df = analyses_df(spark, rows)
    assert seqs(filters.filter_min_speed(df)) == [1, 4, 6, 7, 8, 9]
    assert seqs(filters.filter_min_half_angle(df)) == [1, 2, 3, 4, 5, 7, 8, 9]
    assert seqs(filters.filter_most_accurate(df)) == [1, 2, 3, 4, 5, 6, 7]
    assert seqs(filters.source_filters(df, "2024-01-14")) == [1, 4, 7]


def test_catalog_filter_is_exact_and_all_keeps_nulls(spark):
    rows = [
        analysis(src_seq=1, catalog="RELAY_CATALOG"),
        analysis(src_seq=2, catalog="relay_catalog"),
        analysis(src_seq=3, catalog="RELAY_CATALOG "),
        analysis(src_seq=4, catalog=None),
    ]
    df = analyses_df(spark, rows)
    assert seqs(filters.filter_catalog(df, "RELAY_CATALOG")) == [1]
    assert seqs(filters.filter_catalog(df)) == [1, 2, 3, 4]


def test_drop_incomplete_keeps_empty_and_infinite(spark):
    rows = [
        analysis(src_seq=1, note=""),
        analysis(src_seq=2, speed=float("inf")),
        analysis(src_seq=3, latitude=float("nan")),
        analysis(src_seq=4, link=None),
        analysis(src_seq=5, landed_at=None),
    ]
    assert seqs(filters.drop_incomplete(analyses_df(spark, rows))) == [1, 2, 5]


def test_window_includes_both_ends(spark):
    rows = [
        analysis(src_seq=1, time21_5="2024-01-07T00:00Z"),
        analysis(src_seq=2, time21_5="2024-01-14T23:59Z"),
        analysis(src_seq=3, time21_5="2024-01-06T23:59Z"),
        analysis(src_seq=4, time21_5="2024-01-15T00:00Z"),
        analysis(src_seq=5, time21_5="2024-01-10T03:07:09Z"),
    ]
    df = analyses_df(spark, rows)
    assert seqs(filters.filter_window(df, "2024-01-14")) == [1, 2]
    # A row dated on a process date also lies in the next window.
    assert seqs(filters.filter_window(df, "2024-01-21")) == [2, 4]


def test_over_threshold_is_strict_and_validates_limit(spark):
    rows = [analysis(src_seq=1, halfAngle=30.1), analysis(src_seq=2, halfAngle=30.2), analysis(src_seq=3, halfAngle=float("nan"))]
    df = analyses_df(spark, rows)
    assert seqs(filters.over_threshold(df, "halfAngle", "30.1")) == [2]
    assert seqs(filters.over_threshold(df, "halfAngle", " 30 ")) == [1, 2]
    for bad in [None, "fast", ""]:
        with pytest.raises(ValueError):
            filters.over_threshold(df, "halfAngle", bad)


def test_dedup_keeps_lowest_src_seq_and_groups_nulls(spark):
    rows = [
        analysis(src_seq=5, time21_5="2024-01-10T03:07Z"),
        analysis(src_seq=2, time21_5="2024-01-10T03:07Z"),
        analysis(src_seq=2, time21_5="2024-01-10T03:07Z"),
        analysis(src_seq=3, time21_5="2024-1-10T3:7Z"),
        analysis(src_seq=7, time21_5=None),
        analysis(src_seq=6, time21_5=None),
    ]
    assert seqs(dedup.dedup_by_key(analyses_df(spark, rows))) == [2, 3, 6]


def test_null_note_row_never_displaces_a_complete_one(spark):
    rows = [analysis(src_seq=1, note=None), analysis(src_seq=2, note="second")]
    out = clean_batch(analyses_df(spark, rows), "2024-01-14").collect()
    assert [r["note"] for r in out] == ["second"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(1, 30)), min_size=1, max_size=40), st.integers(1, 7))
def test_dedup_does_not_depend_on_partitioning(spark, keys, parts):
    rows = [analysis(src_seq=s, time21_5=f"2024-01-1{k}T03:07Z") for k, s in keys]
    df = analyses_df(spark, rows)
    a = sorted(tuple(r) for r in dedup.dedup_by_key(df).select("time21_5", "src_seq").collect())
    b = sorted(tuple(r) for r in dedup.dedup_by_key(df.repartition(parts)).select("time21_5", "src_seq").collect())
    want = {}
    for k, s in keys:
        t = f"2024-01-1{k}T03:07Z"
        want[t] = min(want.get(t, s), s)
    assert a == b == sorted(want.items())


def test_note_cut_counts_code_points(spark):
    notes = ["a" * 254, "a" * 255, "a" * 256, "é" * 300, "", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(notes)], "src_seq bigint, note string")
    out = project.truncate_note(df).orderBy("src_seq").collect()
    assert [None if r["note"] is None else len(r["note"]) for r in out] == [254, 255, 255, 255, 0, None]
    assert [r["truncated"] for r in out] == [False, False, True, True, False, None]


def test_dense_ids_match_a_global_row_number(spark):
    rows = [(f"2019-0{1 + i % 3}-0{1 + i % 7}", f"e{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "process_date string, datetime_event string").dropDuplicates()
    got = assign_dense_ids(df, ["process_date", "datetime_event"], 41, num_partitions=5)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("process_date", "datetime_event")) + 41)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_aggregates_match_brute_force(spark):
    vals = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(vals, "k long, v long")
    s = {r["k"]: r["running_total"] for r in running_total(df, ["k"], "v").collect()}
    m = {r["k"]: r["m"] for r in running_aggregate(df, ["k"], "v", "m", "max", num_partitions=6).collect()}
    for k, _ in vals:
        before = [v for kk, v in vals if kk < k]
        assert s[k] == sum(before)
        assert m[k] == (max(before) if before else None)


def test_width_checks_in_characters_and_bytes(spark):
    from obsload import spec
    from obsload.operators.quality import constraint_violations

    # Made-up target rows: a 257-character link, and a note of 255 two-byte characters.
    base = {c: None for c in spec.TARGET_COLUMNS}
    base.update(datetime_event="2024-01-10T03:07Z", type_event="C", isMostAccurate=True, latitude=1.0, longitude=1.0, halfAngle=35.0, speed=650.0, id=1, process_date="2024-01-14")
    long_link = dict(base, link="h" * 257)
    wide_note = dict(base, id=2, note="é" * 255)
    no_id = dict(base, id=None)
    df = spark.createDataFrame([tuple(r[c] for c in spec.TARGET_COLUMNS) for r in (long_link, wide_note, no_id)], spec.TARGET_SCHEMA)
    chars = {r["column_name"]: (r["n_null"], r["n_too_long"]) for r in constraint_violations(df, "chars").collect()}
    octets = {r["column_name"]: (r["n_null"], r["n_too_long"]) for r in constraint_violations(df, "bytes").collect()}
    assert chars == {"link": (0, 1), "id": (1, 0)}
    assert octets == {"link": (0, 1), "note": (0, 1), "id": (1, 0)}
