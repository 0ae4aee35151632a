"""Row filters.  Each keeps rows unchanged and keeps their multiplicity.

The feed applies the window and the fixed request filters itself; these operators apply
the same conditions to landed analyses.  Comparisons are on 32-bit floats, and NaN is
excluded explicitly, because Spark orders NaN above every number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsload import spec
from obsload.functions.rules import python_limit
from obsload.functions.times import event_date, year_prefix_condition


def window_condition(time_col: str, process_date: str | dt.date, lookback: int = spec.LOOKBACK_DAYS) -> Column:
    """True when the event time parses to a date in ``[D - lookback, D]``.

    A parsable time starts with its four-digit year, so a ``startswith`` on the window's
    years is added first: it changes no result and is pushed into the Parquet scan."""
    d = spec.as_date(process_date)
    start = d - dt.timedelta(days=lookback)
    return year_prefix_condition(start, d, time_col) & event_date(time_col).between(F.lit(start), F.lit(d))


def filter_window(
    df: DataFrame, process_date: str | dt.date, lookback: int = spec.LOOKBACK_DAYS, time_col: str = "time21_5"
) -> DataFrame:
    """Rows whose event falls inside the batch window of ``process_date``, both ends included."""
    return df.where(window_condition(time_col, process_date, lookback))


def most_accurate_condition(col: str = "isMostAccurate") -> Column:
    return F.col(col) == F.lit(True)


def filter_most_accurate(df: DataFrame, col: str = "isMostAccurate") -> DataFrame:
    """Rows flagged most accurate; false and null are dropped."""
    return df.where(most_accurate_condition(col))


def at_least_condition(col: str, floor: float) -> Column:
    c = F.col(col)
    return (c >= F.lit(floor).cast("float")) & ~F.isnan(c)


def filter_min_speed(df: DataFrame, floor: float = spec.MIN_SPEED, col: str = "speed") -> DataFrame:
    """Rows with ``speed >= floor``; null and NaN are dropped."""
    return df.where(at_least_condition(col, floor))


def filter_min_half_angle(df: DataFrame, floor: float = spec.MIN_HALF_ANGLE, col: str = "halfAngle") -> DataFrame:
    """Rows with ``halfAngle >= floor``; null and NaN are dropped."""
    return df.where(at_least_condition(col, floor))


def catalog_condition(name: str = spec.CATALOG_ALL, col: str = "catalog") -> Column | None:
    """Exact catalog match, or no condition at all for ``ALL``."""
    if name == spec.CATALOG_ALL:
        return None
    return F.col(col) == F.lit(name)


def filter_catalog(df: DataFrame, name: str = spec.CATALOG_ALL, col: str = "catalog") -> DataFrame:
    """Rows of one catalog, compared exactly; ``ALL`` keeps every row, null catalogs included."""
    cond = catalog_condition(name, col)
    return df if cond is None else df.where(cond)


def request_condition(
    min_speed: float = spec.MIN_SPEED,
    min_half_angle: float = spec.MIN_HALF_ANGLE,
    catalog: str = spec.CATALOG_ALL,
) -> Column:
    """The fixed filters of the weekly request, without the window."""
    cond = most_accurate_condition() & at_least_condition("speed", min_speed) & at_least_condition("halfAngle", min_half_angle)
    cat = catalog_condition(catalog)
    return cond if cat is None else cond & cat


def source_filters(
    df: DataFrame,
    process_date: str | dt.date,
    lookback: int = spec.LOOKBACK_DAYS,
    min_speed: float = spec.MIN_SPEED,
    min_half_angle: float = spec.MIN_HALF_ANGLE,
    catalog: str = spec.CATALOG_ALL,
) -> DataFrame:
    """The window and fixed filters of the weekly request, as one predicate."""
    return df.where(window_condition("time21_5", process_date, lookback) & request_condition(min_speed, min_half_angle, catalog))


def complete_condition(fields: list[str] = spec.FEED_FIELDS) -> Column:
    """True when none of ``fields`` is null and none of the float fields is NaN."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
        if f in spec.FLOAT_FIELDS:
            cond = cond & ~F.isnan(F.col(f))
    return cond


def drop_incomplete(df: DataFrame, fields: list[str] = spec.FEED_FIELDS) -> DataFrame:
    """Drop rows with a null feed field or a NaN float; empty strings and infinities stay."""
    return df.where(complete_condition(fields))


def over_threshold(df: DataFrame, column: str = "speed", limit_text: str | None = "1000") -> DataFrame:
    """Rows whose ``column`` is strictly above the limit, read from text as a 32-bit float.

    A null or non-numeric limit raises before any data is read."""
    if column not in spec.RULE_COLUMNS:
        raise ValueError(f"threshold column must be one of {spec.RULE_COLUMNS}: {column!r}")
    limit = python_limit(limit_text)
    c = F.col(column)
    return df.where((c > F.lit(limit).cast("float")) & ~F.isnan(c))
