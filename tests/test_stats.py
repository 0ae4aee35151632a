"""Approximate statistics hold their stated error bounds against exact answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsload.plans import batches, stats
from obsload.sources.tables import read_analyses
from tests.conftest import data_dir, new_name


@pytest.fixture(scope="module")
def clean(spark):
    return batches.weekly_clean_batches(read_analyses(spark, data_dir("sf0.01"))).cache()


def test_quantiles_within_rank_error(spark, clean):
    speeds = {}
    for r in clean.select("process_date", "speed").collect():
        speeds.setdefault(r[0], []).append(r[1])
    got = stats.speed_quantiles(clean).collect()
    assert len(got) == len(speeds)
    for row in got:
        values = speeds[row["process_date"]]
        n = len(values)
        assert row["n"] == n
        e = max(1, 0.01 * n)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            assert v in values
            assert sum(x < v for x in values) <= q * n + e
            assert sum(x <= v for x in values) >= q * n - e


def test_quantiles_need_one_sketch_per_batch(clean, capsys):
    """The rows of a batch are brought together first, not a sketch from every task."""
    stats.speed_quantiles(clean).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[: plan.rindex("percentile_approx(speed")]


def test_distinct_cmes_within_five_percent(spark, clean):
    exact = {r[0]: r[1] for r in clean.groupBy("process_date").agg(F.count_distinct("associatedCMEID")).collect()}
    for row in stats.distinct_cmes(clean).collect():
        assert abs(row["n_cmes_est"] - exact[row["process_date"]]) <= 0.05 * exact[row["process_date"]]


def test_empty_id_counts_as_a_cme(spark):
    clean = spark.createDataFrame([("2019-07-14", ""), ("2019-07-14", ""), ("2019-07-21", "x")], "process_date string, associatedCMEID string")
    assert sorted(map(tuple, stats.distinct_cmes(clean).collect())) == [("2019-07-14", 2, 1.0), ("2019-07-21", 1, 1.0)]


def test_rolling_profile_within_bounds(spark, clean, scratch_dir):
    """Every span of weeks against its rows, also after one week was stored anew."""
    first, last, weeks = "2018-12-30", "2020-06-28", 52
    table = stats.summary_table(spark, new_name(), scratch_dir)
    stats.store_summaries(clean.where(F.col("process_date").between(first, last)), table, first, last)
    changed = clean.where("process_date = '2019-07-14'").limit(1)
    stats.store_summaries(changed, table, "2019-07-14", "2019-07-14")
    rows = clean.where(F.col("process_date").between(first, last) & (F.col("process_date") != "2019-07-14")).unionByName(changed)
    rows = [(dt.date.fromisoformat(r[0]), r[1], r[2]) for r in rows.select("process_date", "speed", "associatedCMEID").collect()]
    got = {r["process_date"]: r for r in stats.rolling_profile(table.read(), first, last, weeks).collect()}
    day = dt.date.fromisoformat(first)
    while day <= dt.date.fromisoformat(last):
        span = [r for r in rows if day - dt.timedelta(7 * (weeks - 1)) <= r[0] <= day]
        row = got.pop(str(day), None)
        assert (row["n_rows"] if row else 0) == len(span)
        if span:
            speeds, e = [r[1] for r in span], max(1, 0.01 * len(span))
            for q, v in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
                assert v in speeds
                assert sum(x < v for x in speeds) <= q * len(span) + e
                assert sum(x <= v for x in speeds) >= q * len(span) - e
            exact = len({r[2] for r in span})
            assert abs(row["n_cmes_est"] - exact) <= 0.05 * exact
        day += dt.timedelta(7)
    assert not got


def test_heavy_ids_against_brute_force(spark):
    a = read_analyses(spark, data_dir("odd"))
    pairs = {(r[0], r[1]) for r in a.select("src_seq", "associatedCMEID").collect()}
    total = len({s for s, _ in pairs})
    share = {}
    for _, cme in pairs:
        if cme is not None:
            share[cme] = share.get(cme, 0) + 1 / total
    got = {r[0]: r[1] for r in stats.heavy_cme_ids(a).collect()}
    assert {k for k, v in share.items() if v >= 0.01} <= set(got)
    assert all(share[k] >= 0.005 and abs(v - share[k]) <= 0.001 for k, v in got.items())
