"""Arrivals at Earth and differences between catalogs, with results worked out by hand."""

import datetime as dt

from obsload import spec
from obsload.plans import storms
from tests.helpers import analyses_df, analysis

T0 = dt.datetime(2024, 1, 1)


def test_periods_join_arrivals_up_to_the_gap(spark):
    hours = [(0, 500.0), (24, 700.0), (24, 600.0), (48.02, 900.0), (100, 400.0)]
    rows = [(T0 + dt.timedelta(minutes=round(60 * h)), speed) for h, speed in hours]
    found = storms.arrival_periods(spark.createDataFrame(rows, "arrival timestamp_ntz, speed float")).collect()
    at = lambda h: T0 + dt.timedelta(minutes=round(60 * h))
    assert sorted(map(tuple, found)) == [(at(0), at(24), 3, 700.0), (at(48.02), at(48.02), 1, 900.0), (at(100), at(100), 1, 400.0)]
    assert storms.arrival_periods(spark.createDataFrame([], "arrival timestamp_ntz, speed float")).count() == 0


def test_only_events_that_head_for_earth_arrive(spark):
    # Latitude, longitude, half angle and speed; all values are made up.
    cases = [(0.0, 30.0, 30.0, 1000.0), (0.0, 31.0, 30.0, 1000.0), (60.0, 60.0, 70.0, 1000.0), (0.0, 0.0, 40.0, 0.5)]
    cases += [(0.0, 0.0, 40.0, float("inf")), (float("nan"), 0.0, 40.0, 1000.0), (0.0, 180.0, 180.0, 1.0)]
    row = dict.fromkeys(spec.TARGET_COLUMNS) | {"process_date": "2024-01-07"}
    stored = [
        row | {"id": i, "datetime_event": f"2024-01-01T00:0{i}Z", "latitude": a, "longitude": b, "halfAngle": c, "speed": d}
        for i, (a, b, c, d) in enumerate(cases)
    ]
    stored = spark.createDataFrame([tuple(r[c] for c in spec.TARGET_COLUMNS) for r in stored], spec.TARGET_SCHEMA)
    assert sorted(map(tuple, storms.earth_arrivals(stored).collect())) == [
        (T0 + dt.timedelta(minutes=2243), 1000.0),
        (T0 + dt.timedelta(minutes=6 + 2243632), 1.0),
    ]


def test_each_cme_weighs_the_same(spark):
    rows = [("x", "a", 500.0), ("x", " A ", 700.0), ("x", "B", 550.0), ("y", "A", 400.0), ("y", "b", 500.0), ("z", "A", 900.0)]
    rows += [("x", "A", float("nan")), (None, "B", 1.0), ("z", None, 1.0), ("z", "B", float("inf")), ("y", "c", 400.0)]
    made = [analysis(src_seq=i, associatedCMEID=cme, catalog=catalog, speed=speed) for i, (cme, catalog, speed) in enumerate([*rows, *rows])]
    found = storms.catalog_speed_bias(analyses_df(spark, made)).collect()
    assert sorted(map(tuple, found)) == [("A", "B", 2, -25.0, 75.0), ("A", "C", 1, 0.0, 0.0), ("B", "C", 1, 100.0, 100.0)]
