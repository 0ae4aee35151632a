"""Summaries of batches, with results written out by hand."""

import pytest

from obsload import jobs
from obsload.plans.batches import catalog_mix, measure_summary
from obsload.plans.target import cme_batch_span
from tests.conftest import data_dir


def test_measure_summary(spark):
    rows = [("2019-07-14", 500.0, 30.0), ("2019-07-14", 700.0, 45.0), ("2019-07-14", 900.0, 30.0), ("2019-07-28", 600.5, 31.0)]
    clean = spark.createDataFrame(rows, "process_date string, speed float, halfAngle float")
    found = sorted(map(tuple, measure_summary(clean, "2019-07-14", "2019-07-28").collect()))
    assert found == [
        ("2019-07-14", 3, 500.0, 700.0, 900.0, 30.0, 35.0, 45.0),
        ("2019-07-21", 0, None, None, None, None, None, None),
        ("2019-07-28", 1, 600.5, 600.5, 600.5, 31.0, 31.0, 31.0),
    ]


def test_catalog_mix(spark):
    names = ["M2M_CATALOG", " m2m_catalog\t", "\u00a0M2M_Catalog\u2003\n", "A  b", "", " \u3000"]
    clean = spark.createDataFrame([("2019-07-14", n) for n in names] + [("2019-07-21", "a  B")], "process_date string, catalog_event string")
    assert sorted(map(tuple, catalog_mix(clean).collect())) == [
        ("2019-07-14", "", 2),
        ("2019-07-14", "A  B", 1),
        ("2019-07-14", "M2M_CATALOG", 3),
        ("2019-07-21", "A  B", 1),
    ]


def test_cme_batch_span(spark):
    rows = [("x", "2019-7-14"), ("x", "2019-07-14"), ("x", "2019-12-01"), ("x", "2019-02-30"), ("x", None), ("X", "2019-07-14"), ("", "2020-1-5"), (None, "2019-07-14")]
    stored = spark.createDataFrame(rows, "associatedCMEID string, process_date string")
    assert sorted(map(tuple, cme_batch_span(stored).collect())) == [
        ("", "2020-01-05", "2020-01-05", 1),
        ("X", "2019-07-14", "2019-07-14", 1),
        ("x", "2019-07-14", "2019-12-01", 2),
    ]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_summaries_add_up_to_the_backfill(spark, tables):
    n = jobs.weekly_backfill(spark, data_dir(tables)).count()
    assert jobs.batch_measure_summary(spark, data_dir(tables)).agg({"n_rows": "sum"}).head()[0] == n
    assert jobs.catalog_mix(spark, data_dir(tables)).agg({"n_analyses": "sum"}).head()[0] == n
    assert jobs.cme_batch_span(spark, data_dir(tables)).where("n_batches < 1 or first_batch > last_batch").count() == 0
