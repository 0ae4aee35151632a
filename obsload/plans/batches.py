"""Clean batches: one process date, or every weekly date of a range in one pass.

A batch for process date D holds the analyses whose event date lies in ``[D-7, D]``,
that pass the request filters (most accurate, speed >= 500, half angle >= 30), that
have all 11 feed fields and no NaN, deduplicated per exact event-time text (lowest
``src_seq`` kept), projected to the 14 clean columns.

For a range of weekly dates every row is mapped to the one or two windows that hold it
by arithmetic on its date (no join with a table of dates), and deduplication runs per
``(process_date, time21_5)``, so a multi-year backfill is one scan and one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsload import spec
from obsload.functions.times import event_date, event_timestamp, process_dates_for, sunday_on_or_after
from obsload.operators.dedup import keep_first
from obsload.operators.filters import complete_condition, request_condition, window_condition
from obsload.operators.project import clean_projection


def _with_single_window(df: DataFrame, process_date: str | dt.date, lookback: int) -> DataFrame:
    d = spec.as_date(process_date)
    return df.where(window_condition("time21_5", d, lookback)).withColumn("_pd", F.lit(d))


def rows_in_weekly_windows(df: DataFrame, first: str | dt.date, last: str | dt.date, lookback: int = spec.LOOKBACK_DAYS) -> DataFrame:
    """One row per row and process date ``_pd`` whose window holds it."""
    dates = process_dates_for(event_date("time21_5"), first, last, lookback)
    return df.withColumn("_pd", F.explode(dates))


def _narrow(df: DataFrame, note_length: int, keep: list[str] = ()) -> DataFrame:
    """Only the columns a clean batch needs, with the note already cut: notes can be
    thousands of characters and only the first ``note_length`` survive, so cutting before
    the deduplication shuffle shrinks what is shuffled without changing the result."""
    fields = [c for c in spec.FEED_FIELDS if c != "note"]
    return df.select(*keep, "_pd", "src_seq", *fields, F.substring("note", 1, note_length).alias("note"))


def _dedup_and_project(df: DataFrame, note_length: int, keep: list[str] = ()) -> DataFrame:
    kept = keep_first(_narrow(df, note_length, keep), ["_pd", "time21_5"])
    return clean_projection(kept, F.col("_pd").cast("string"), note_length, keep)


def clean_batch(
    analyses: DataFrame,
    process_date: str | dt.date = spec.DEFAULT_PROCESS_DATE,
    lookback: int = spec.LOOKBACK_DAYS,
    min_speed: float = spec.MIN_SPEED,
    min_half_angle: float = spec.MIN_HALF_ANGLE,
    catalog: str = spec.CATALOG_ALL,
    note_length: int = spec.NOTE_LENGTH,
) -> DataFrame:
    """The clean batch of one process date, one row per kept event-time text."""
    rows = analyses.where(request_condition(min_speed, min_half_angle, catalog) & complete_condition())
    return _dedup_and_project(_with_single_window(rows, process_date, lookback), note_length)


def weekly_clean_batches(
    analyses: DataFrame,
    first: str | dt.date = spec.DEFAULT_FIRST_DATE,
    last: str | dt.date = spec.DEFAULT_LAST_DATE,
    lookback: int = spec.LOOKBACK_DAYS,
    min_speed: float = spec.MIN_SPEED,
    min_half_angle: float = spec.MIN_HALF_ANGLE,
    catalog: str = spec.CATALOG_ALL,
    note_length: int = spec.NOTE_LENGTH,
    keep: list[str] = (),
) -> DataFrame:
    """Every weekly clean batch from ``first`` to ``last`` (steps of 7 days), unioned.

    Equals the union of :func:`clean_batch` over the dates; deduplication is per batch.
    ``keep`` names columns of the analyses to put before the clean ones, such as when the
    rows that survived had landed."""
    rows = analyses.where(request_condition(min_speed, min_half_angle, catalog) & complete_condition())
    return _dedup_and_project(rows_in_weekly_windows(rows, first, last, lookback), note_length, keep)


def batch_preview(clean: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a clean batch by event-time text (a top-n, not a full sort)."""
    return clean.orderBy("datetime_event").limit(n)


def date_spine(spark, first: str | dt.date, last: str | dt.date, step_days: int = 7) -> DataFrame:
    """One row per process date ``first, first+step, ... <= last`` (column ``process_date``, date)."""
    f, l = spec.as_date(first), spec.as_date(last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(f), F.lit(l), F.expr(f"INTERVAL {int(step_days)} DAYS"))).alias("process_date")
    )


def measure_summary(clean: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Rows and the smallest, mean and largest speed and half angle of every weekly batch of
    ``[first, last]``; an empty batch has 0 rows and null measures."""
    measures = {"speed": "speed", "half_angle": "halfAngle"}
    per_batch = clean.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("_n"),
        *[f(column).alias(f"{kind}_{name}") for name, column in measures.items() for kind, f in (("min", F.min), ("mean", F.avg), ("max", F.max))],
    )
    spine = date_spine(clean.sparkSession, first, last).select(F.col("process_date").cast("string").alias("process_date"))
    return spine.join(per_batch, "process_date", "left").select(
        "process_date", F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows"), *[f"{kind}_{name}" for name in measures for kind in ("min", "mean", "max")]
    )


def folded_catalog(column: str) -> Column:
    """A catalog's name without regard to its case and to white space around it, Unicode spaces
    included."""
    return F.upper(F.regexp_replace(column, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def catalog_mix(clean: DataFrame) -> DataFrame:
    """Analyses per batch and catalog, however the catalog's name was typed."""
    return clean.groupBy("process_date", folded_catalog("catalog_event").alias("catalog")).agg(F.count(F.lit(1)).alias("n_analyses"))


def stage_counts(
    analyses: DataFrame,
    first: str | dt.date = spec.DEFAULT_FIRST_DATE,
    last: str | dt.date = spec.DEFAULT_LAST_DATE,
    lookback: int = spec.LOOKBACK_DAYS,
) -> DataFrame:
    """Per weekly batch: rows in the window, passing the request filters, complete, and clean.

    One scan: counts are first combined per (batch, event-time text), which also tells
    whether the key survives into the clean batch, then summed per batch."""
    spark = analyses.sparkSession
    windowed = rows_in_weekly_windows(analyses.select("time21_5", *[c for c in spec.FEED_FIELDS if c != "time21_5"]), first, last, lookback)
    filtered = request_condition()
    complete = filtered & complete_condition()
    per_key = windowed.groupBy("_pd", "time21_5").agg(
        F.count(F.lit(1)).alias("n_window"),
        F.count_if(filtered).alias("n_filtered"),
        F.count_if(complete).alias("n_complete"),
    )
    counts = per_key.groupBy("_pd").agg(
        F.sum("n_window").alias("n_window"),
        F.sum("n_filtered").alias("n_filtered"),
        F.sum("n_complete").alias("n_complete"),
        F.count_if(F.col("n_complete") > 0).alias("n_clean"),
    )
    spine = date_spine(spark, first, last)
    return spine.join(counts, spine.process_date == counts._pd, "left").select(
        spine.process_date.cast("string").alias("process_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_window", "n_filtered", "n_complete", "n_clean")],
    )


def rows_reaching_dedup(
    analyses: DataFrame,
    first: str | dt.date = spec.DEFAULT_FIRST_DATE,
    last: str | dt.date = spec.DEFAULT_LAST_DATE,
    lookback: int = spec.LOOKBACK_DAYS,
) -> DataFrame:
    """Rows, with their process date ``_pd``, that reach deduplication in some weekly batch."""
    rows = analyses.where(request_condition() & complete_condition())
    return rows_in_weekly_windows(rows, first, last, lookback)


def duplicate_groups(
    analyses: DataFrame,
    first: str | dt.date = spec.DEFAULT_FIRST_DATE,
    last: str | dt.date = spec.DEFAULT_LAST_DATE,
) -> DataFrame:
    """Per batch, the event-time keys held by two or more rows that reach deduplication."""
    return (
        rows_reaching_dedup(analyses, first, last)
        .groupBy("_pd", "time21_5")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("src_seq").alias("n_distinct"),
            F.min("src_seq").alias("kept_src_seq"),
        )
        .where(F.col("n_rows") >= 2)
        .select(F.col("_pd").cast("string").alias("process_date"), "time21_5", "n_rows", "n_distinct", "kept_src_seq")
    )


def window_membership(
    analyses: DataFrame,
    first: str | dt.date = spec.DEFAULT_FIRST_DATE,
    last: str | dt.date = spec.DEFAULT_LAST_DATE,
    lookback: int = spec.LOOKBACK_DAYS,
) -> DataFrame:
    """Each distinct ``src_seq`` paired with every weekly batch whose window holds it."""
    dates = process_dates_for(event_date("time21_5"), first, last, lookback)
    return (
        analyses.select("src_seq", F.explode(dates).alias("pd"))
        .distinct()
        .select("src_seq", F.col("pd").cast("string").alias("process_date"))
    )


def rerun_plan(
    analyses: DataFrame,
    first: str | dt.date = spec.DEFAULT_FIRST_DATE,
    last: str | dt.date = spec.DEFAULT_LAST_DATE,
) -> DataFrame:
    """Batches whose rows landed after the weekly run (00:00 on D+1), and whether the late
    rows bring event-time keys the run did not see."""
    rows = rows_reaching_dedup(analyses, first, last)
    run_at = F.date_add(F.col("_pd"), 1).cast("timestamp_ntz")
    late = F.col("landed_at") >= run_at
    per_key = rows.groupBy("_pd", "time21_5").agg(
        F.count_if(late).alias("n_late"),
        F.count_if(~late | F.col("landed_at").isNull()).alias("n_on_time"),
    )
    return (
        per_key.groupBy("_pd")
        .agg(
            F.sum("n_late").cast("long").alias("n_late"),
            F.count_if((F.col("n_late") > 0) & (F.col("n_on_time") == 0)).alias("n_new_keys"),
        )
        .where(F.col("n_late") > 0)
        .select(
            F.col("_pd").cast("string").alias("process_date"),
            "n_late",
            "n_new_keys",
            (F.col("n_new_keys") > 0).alias("needs_rerun"),
        )
    )


def late_arrivals(analyses: DataFrame, min_days: int = 8) -> DataFrame:
    """Distinct analyses that landed at least ``min_days`` after their event time."""
    ts = event_timestamp("time21_5")
    rows = analyses.select("src_seq", "time21_5", "landed_at", ts.alias("_ts"))
    # Whole days between two zone-free timestamps, whatever the session's time zone.
    lag = F.extract(F.lit("DAY"), F.col("landed_at") - F.col("_ts"))
    return (
        rows.where(F.col("_ts").isNotNull() & (F.col("landed_at") >= F.col("_ts") + F.make_dt_interval(F.lit(min_days))))
        .select(
            "src_seq",
            "time21_5",
            "landed_at",
            lag.cast("int").alias("lag_days"),
            sunday_on_or_after(F.col("_ts").cast("date")).cast("string").alias("process_date"),
        )
        .distinct()
    )


def quarantine_reasons(analyses: DataFrame) -> DataFrame:
    """Distinct analyses that bad data keeps out of every batch, with the first reason."""
    missing_required = F.lit(False)
    for f in spec.REQUIRED_FIELDS[1:]:
        missing_required = missing_required | F.col(f).isNull()
    nan_value = F.lit(False)
    for f in spec.FLOAT_FIELDS:
        nan_value = nan_value | F.isnan(F.col(f))
    missing_optional = F.lit(False)
    for f in spec.OPTIONAL_FIELDS:
        missing_optional = missing_optional | F.col(f).isNull()
    reason = (
        F.when(F.col("time21_5").isNull(), "null_time")
        .when(event_timestamp("time21_5").isNull(), "bad_time")
        .when(missing_required, "missing_required")
        .when(nan_value, "nan_value")
        .when(missing_optional, "missing_optional")
    )
    return (
        analyses.select("src_seq", "file_id", "time21_5", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def clean_batches_by_row_date(
    rows: DataFrame,
    date_col: str,
    group_cols: list[str],
    lookback: int = spec.LOOKBACK_DAYS,
    note_length: int = spec.NOTE_LENGTH,
) -> DataFrame:
    """Clean batches where every row carries its own process date ``date_col`` (a date),
    such as the records of many fetches; deduplication is per ``group_cols`` and key.

    Returns ``group_cols`` followed by the 14 clean columns."""
    d = F.col(date_col)
    ev = event_date("time21_5")
    kept = rows.where(
        d.isNotNull() & ev.between(F.date_sub(d, lookback), d) & request_condition() & complete_condition()
    ).withColumn("_pd", d)
    deduped = keep_first(_narrow(kept, note_length, group_cols), [*group_cols, "time21_5"])
    return clean_projection(deduped, F.col("_pd").cast("string"), note_length, keep=group_cols)
