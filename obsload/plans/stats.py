"""Batch statistics: approximate quantiles, approximate distinct counts, heavy ids, and
summaries of batches that are stored once and merged over any span of weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsload import spec
from obsload.plans.batches import date_spine, weekly_clean_batches
from obsload.sinks.target import TargetTable

# percentile_approx accuracy: relative rank error is 1/accuracy, far inside 1% of n.
QUANTILE_ACCURACY = 10_000
# Size of a mergeable quantile sketch; its rank error is about 0.2% of n.
QUANTILE_SKETCH_K = 2000

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("n_rows", T.LongType()),
        T.StructField("speeds", T.BinaryType()),
        T.StructField("cmes", T.BinaryType()),
        T.StructField("process_date", T.StringType()),
    ]
)


def speed_quantiles(clean: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per clean batch: row count and approximate speed quantiles (Greenwald-Khanna sketches).

    A batch holds one row per event-time text of its 8 days, so it stays small however much
    has landed, and one task summarises it.  Sketches of its parts would cost more to merge
    the more tasks made them."""
    q = F.percentile_approx("speed", list(quantiles), QUANTILE_ACCURACY)
    names = ["p" + f"{x:g}".split(".")[1].ljust(2, "0") for x in quantiles]
    return (
        clean.select("process_date", "speed")
        .repartition("process_date")
        .groupBy("process_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("process_date", "n", *[F.col("_q")[i].cast("float").alias(n) for i, n in enumerate(names)])
    )


def approx_speed_quantiles(analyses: DataFrame, first: str | dt.date = spec.DEFAULT_FIRST_DATE, last: str | dt.date = spec.DEFAULT_LAST_DATE) -> DataFrame:
    return speed_quantiles(weekly_clean_batches(analyses, first, last))


def cme_sketch(lg_k: int) -> Column:
    """A HyperLogLog sketch of the CME ids.  Sketches skip empty texts, hence the prefix."""
    return F.hll_sketch_agg(F.concat(F.lit("="), F.col("associatedCMEID")), lg_k)


def distinct_cmes(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per batch: exact row count and an estimate of distinct CME ids
    from a HyperLogLog sketch of 2^``lg_k`` cells, nearly exact for small batches."""
    return clean.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(cme_sketch(lg_k)).cast("double").alias("n_cmes_est"),
    )


def approx_distinct_cmes(analyses: DataFrame, first: str | dt.date = spec.DEFAULT_FIRST_DATE, last: str | dt.date = spec.DEFAULT_LAST_DATE) -> DataFrame:
    return distinct_cmes(weekly_clean_batches(analyses, first, last))


def summary_table(spark: SparkSession, name: str, location: str) -> TargetTable:
    """The table of batch summaries: per batch its row count and sketches of its speeds and
    CME ids, some kilobytes however large the batch."""
    return TargetTable(spark, name, location, schema=SUMMARY_SCHEMA).ensure()


def store_summaries(clean: DataFrame, table: TargetTable, first: str | dt.date, last: str | dt.date, lg_k: int = 14) -> None:
    """Summarise the clean batches of ``[first, last]``, replacing the summaries of these weeks
    only.  A new or reloaded week is stored by passing its batch and its date twice."""
    summaries = clean.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.kll_sketch_agg_float("speed", QUANTILE_SKETCH_K).alias("speeds"), cme_sketch(lg_k).alias("cmes")
    )
    table.replace_batches(summaries, [str(r[0]) for r in date_spine(table.spark, first, last).collect()])


def rolling_profile(summaries: DataFrame, first: str | dt.date, last: str | dt.date, weeks: int = 52) -> DataFrame:
    """At every weekly date of ``[first, last]``, the row count, speed quantiles and distinct CMEs
    of the ``weeks`` batches up to it, merged from their summaries alone."""
    start, end = F.lit(spec.as_date(first)), F.lit(spec.as_date(last))
    week = F.col("process_date").cast("date")
    covering = F.sequence(week, F.least(F.date_add(week, 7 * (weeks - 1)), end), F.expr("INTERVAL 7 DAYS"))
    merged = (
        summaries.where(week.between(start, end))
        .select(F.explode(F.transform(covering, lambda day: day.cast("string"))).alias("process_date"), "n_rows", "speeds", "cmes")
        .groupBy("process_date")
        .agg(F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_float("speeds").alias("_speeds"), F.hll_union_agg("cmes").alias("_cmes"))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return merged.select(
        "process_date",
        "n_rows",
        *[F.kll_sketch_get_quantile_float("_speeds", F.lit(q)).alias(name) for name, q in quantiles.items()],
        F.hll_sketch_estimate("_cmes").cast("double").alias("n_cmes_est"),
    )


def heavy_cme_ids(analyses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """CME ids carried by at least ``min_share`` of the distinct analyses (``src_seq``).

    Copies of a row share its ``src_seq``, so rows are first reduced to distinct
    ``(src_seq, id)`` pairs; the per-id counts are then exact, partially aggregated on
    the map side, and a hot id never gathers in one task."""
    pairs = analyses.select("src_seq", "associatedCMEID").distinct()
    total = pairs.agg(F.count_distinct("src_seq").alias("n")).collect()[0]["n"]
    if not total:
        return analyses.sparkSession.createDataFrame([], "associatedCMEID string, share_est double")
    return (
        pairs.where(F.col("associatedCMEID").isNotNull())
        .groupBy("associatedCMEID")
        .agg((F.count(F.lit(1)) / F.lit(float(total))).alias("share_est"))
        .where(F.col("share_est") >= F.lit(min_share))
    )
