"""What the stored analyses say about storms: when they reach Earth, and how far the
catalogs disagree about them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsload import spec
from obsload.functions.times import event_timestamp
from obsload.operators.ids import running_aggregate, running_total
from obsload.plans.batches import folded_catalog
from obsload.plans.target import distinct_events

# From 21.5 solar radii, where an analysis gives the time and speed, to Earth at 215.
KM_TO_EARTH = 134_617_950


def earth_arrivals(stored: DataFrame) -> DataFrame:
    """The stored events that head for Earth: ``arrival``, cut to the minute, and ``speed``.

    An event does when the angle between its direction and Earth's is within its half angle.
    It keeps its speed on the way.  Events without a time, with a NaN or infinite measure or
    slower than 1 km/s are left out."""
    usable = event_timestamp("datetime_event").isNotNull() & (F.col("speed") >= 1)
    for measure in ("latitude", "longitude", "halfAngle", "speed"):
        usable &= F.abs(measure) < F.lit(float("inf"))  # false for NaN too, which sorts above
    cosine = lambda angle: F.cos(F.radians(F.col(angle).cast("double")))
    minutes = F.floor(F.lit(float(KM_TO_EARTH)) / F.col("speed").cast("double") / 60).cast("int")
    return (
        distinct_events(stored)
        .where(usable & (cosine("latitude") * cosine("longitude") >= cosine("halfAngle")))
        .select((event_timestamp("datetime_event") + F.make_dt_interval(mins=minutes)).alias("arrival"), "speed")
    )


def arrival_periods(arrivals: DataFrame, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Join arrivals at most ``gap`` apart into periods, with their number and highest speed.

    Arrivals are first combined by minute; periods then follow from running values over
    range partitions, so that no task needs the whole history."""
    minutes = arrivals.groupBy("arrival").agg(F.count(F.lit(1)).alias("_n"), F.max("speed").alias("_speed"))
    minutes = running_aggregate(minutes, ["arrival"], "arrival", "_last", "max")
    starts = F.col("_last").isNull() | (F.col("arrival") - F.col("_last") > F.lit(gap))
    minutes = running_total(minutes.withColumn("_starts", starts.cast("long")), ["arrival"], "_starts", "_earlier")
    return (
        minutes.groupBy((F.col("_earlier") + F.col("_starts")).alias("_period"))
        .agg(
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            F.sum("_n").alias("n_events"),
            F.max("_speed").alias("max_speed"),
        )
        .drop("_period")
    )


def catalog_speed_bias(analyses: DataFrame) -> DataFrame:
    """How the speeds of two catalogs differ over the CMEs that both measured.

    An analysis counts once however often it was sent, and a CME once however many analyses
    it has, so what is joined is one mean speed per CME and catalog."""
    fields = [F.sha2(f, 256).alias(f) if f in ("note", "link") else F.col(f) for f in spec.FEED_FIELDS]
    usable = F.col("associatedCMEID").isNotNull() & F.col("catalog").isNotNull() & (F.abs("speed") < F.lit(float("inf")))
    speeds = (
        analyses.where(usable)
        .select(*fields)
        .distinct()
        .groupBy("associatedCMEID", folded_catalog("catalog").alias("catalog"))
        .agg(F.avg(F.col("speed").cast("double")).alias("speed"))
    )
    a, b = (speeds.select("associatedCMEID", F.col("catalog").alias(f"catalog_{x}"), F.col("speed").alias(f"_{x}")) for x in "ab")
    difference = F.col("_a") - F.col("_b")
    return (
        a.join(b, "associatedCMEID")
        .where(F.col("catalog_a") < F.col("catalog_b"))
        .groupBy("catalog_a", "catalog_b")
        .agg(F.count(F.lit(1)).alias("n_cmes"), F.avg(difference).alias("mean_diff"), F.avg(F.abs(difference)).alias("mean_abs_diff"))
    )
