"""Clean batches of dates that need not be a week apart, against a plain comparison of every
event with every window."""

import datetime as dt
import random

import pytest

from obsload.plans.replay import clean_batches_for_dates
from tests.helpers import analyses_df, analysis


@pytest.mark.parametrize("lookback", [0, 1, 7, 30])
def test_windows_match_brute_force(spark, lookback):
    rng = random.Random(lookback)
    day = lambda: dt.date(1969, 12, 1) + dt.timedelta(rng.randrange(90))  # around the origin of the bins
    rows = [(day(), seq) for seq in range(200)]
    dates = {day() for _ in range(25)}
    analyses = analyses_df(spark, [analysis(src_seq=seq, time21_5=f"{d}T00:00Z", speed=1000.0 + seq) for d, seq in rows])
    wanted = {}
    for d, seq in rows:
        for end in dates:
            if end - dt.timedelta(lookback) <= d <= end:
                key = (str(end), f"{d}T00:00Z")
                wanted[key] = min(wanted.get(key, 2000.0), 1000.0 + seq)
    asked = spark.createDataFrame([(d,) for d in [*dates, *dates]], "_pd date")
    found = clean_batches_for_dates(analyses, asked, lookback).select("process_date", "datetime_event", "speed").collect()
    assert sorted(map(tuple, found)) == sorted((*key, speed) for key, speed in wanted.items())
