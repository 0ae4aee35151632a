"""The command line runs a reload and a weekly job against a fresh target."""

import os

from pyspark.sql import functions as F

from obsload.__main__ import main
from obsload.sinks.target import TargetTable
from tests.conftest import data_dir, new_name


def test_cli_reload_and_weekly(spark, scratch_dir):
    tables = data_dir("sf0.001")
    target = [new_name(), "--location", os.path.join(scratch_dir, "target")]
    main(["reload", "--tables", tables, "--target", *target, "--date", "2019-7-14"])
    t = TargetTable(spark, target[0], target[2])
    assert t.read().where(F.col("process_date") != "2019-07-14").count() == 0
    n = t.read().count()
    runs, alerts = os.path.join(scratch_dir, "runs"), os.path.join(scratch_dir, "alerts")
    result = main(["weekly", "--tables", tables, "--target", *target, "--runs", runs, "--alerts", alerts, "--date", "2019-07-14"])
    assert result["status"] in ("ok", "error")
    if result["status"] == "ok":
        assert t.read().count() == result["n_loaded"]
    else:
        assert t.read().count() == n
    assert spark.read.parquet(runs).count() == 1
