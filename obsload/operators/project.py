"""Projections: rename to target names, derive date and time, cut notes, stamp batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsload import spec
from obsload.functions.text import truncate_text
from obsload.functions.times import event_time_parts


def standardize_columns(df: DataFrame, process_date: str | dt.date, keep: list[str] = ("src_seq",)) -> DataFrame:
    """Rename the feed fields to target names and stamp every row with ``process_date``."""
    d = spec.date_text(process_date)
    cols = [F.col(c) for c in keep]
    for f in spec.FEED_FIELDS:
        cols.append(F.col(f).alias(spec.RENAMES.get(f, f)))
    cols.append(F.lit(d).alias("process_date"))
    return df.select(*cols)


def event_date_time(df: DataFrame, time_col: str = "time21_5") -> DataFrame:
    """Add ``date_event`` (yyyy-MM-dd) and ``time_event`` (HH:mm:00) parsed from the event time."""
    parts = event_time_parts(time_col)
    return df.withColumns({"date_event": parts["date_event"], "time_event": parts["time_event"]})


def truncate_note(df: DataFrame, n: int = spec.NOTE_LENGTH, col: str = "note") -> DataFrame:
    """Cut ``note`` to its first ``n`` code points and flag the rows that were cut."""
    return df.withColumns(
        {"truncated": F.char_length(F.col(col)) > F.lit(n), col: truncate_text(F.col(col), n)}
    )


def clean_projection(
    df: DataFrame,
    process_date: Column | str | dt.date,
    note_length: int = spec.NOTE_LENGTH,
    keep: list[str] = (),
) -> DataFrame:
    """The 14 clean-batch columns from deduplicated feed rows, in one select, after the
    columns named in ``keep``."""
    if not isinstance(process_date, Column):
        process_date = F.lit(spec.date_text(process_date))
    parts = event_time_parts("time21_5")
    return df.select(
        *keep,
        F.col("time21_5").alias("datetime_event"),
        F.col("type").alias("type_event"),
        F.col("catalog").alias("catalog_event"),
        truncate_text(F.col("note"), note_length).alias("note"),
        "link",
        "isMostAccurate",
        "associatedCMEID",
        "latitude",
        "longitude",
        "halfAngle",
        "speed",
        parts["date_event"].alias("date_event"),
        parts["time_event"].alias("time_event"),
        process_date.cast("string").alias("process_date"),
    )
