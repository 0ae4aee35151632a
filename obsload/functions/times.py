"""Event-time and process-date expressions.

Event times are minute-precision text such as ``2024-01-10T03:07Z``.  The ``Z`` is a
literal: no time-zone conversion ever happens, so every expression here is built from
the digits of the text and gives the same answer under any session time zone and with
ANSI mode on or off.  Text that does not parse gives NULL rather than an error; callers
that must reject bad input test for that NULL explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsload.spec import as_date

# A parsable event time: four-digit year, then 1- or 2-digit month and day, an hour from
# 0 to 23 and a minute from 0 to 59 (1 or 2 digits each), a literal T and a literal Z,
# nothing before or after.  Whether the date is real is checked by the date parser.
EVENT_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([01]?[0-9]|2[0-3]):([0-5]?[0-9])Z\z"

# A process date: four-digit year, 1- or 2-digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(c: Column | str) -> Column:
    """Calendar date of an event time; NULL when the text does not parse."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.try_to_date(F.substring_index(c, "T", 1), "yyyy-M-d"))


def event_time_parts(c: Column | str) -> dict[str, Column]:
    """Parse an event-time column into ``date`` (date), ``date_event`` (``yyyy-MM-dd``),
    ``time_event`` (``HH:mm:00``) and ``ts`` (timestamp_ntz), all NULL when the text is
    not exactly ``yyyy-M-dTH:mZ`` naming a real date and time."""
    c = _col(c)
    date = event_date(c)

    def group(i: int) -> Column:
        return F.regexp_extract(c, EVENT_TIME_PATTERN, i).cast("int")

    hour, minute = group(4), group(5)
    return {
        "date": date,
        "date_event": date.cast("string"),
        "time_event": F.when(date.isNotNull(), F.format_string("%02d:%02d:00", hour, minute)),
        "ts": F.when(date.isNotNull(), F.try_make_timestamp_ntz(group(1), group(2), group(3), hour, minute, F.lit(0))),
    }


def year_prefix_condition(first_day: dt.date, last_day: dt.date, col: str = "time21_5") -> Column:
    """``col`` starts with one of the years from ``first_day`` to ``last_day``.

    Every parsable event time starts with its four-digit year, so adding this to a window
    test never drops a row of the window; unlike the parse it is pushed into the Parquet
    scan, where row-group statistics let Spark skip data of other years."""
    cond = None
    for year in range(first_day.year, last_day.year + 1):
        c = F.col(col).startswith(f"{year:04d}-")
        cond = c if cond is None else cond | c
    return cond


def event_timestamp(c: Column | str) -> Column:
    """Event time as ``timestamp_ntz``; NULL when it does not parse."""
    return event_time_parts(c)["ts"]


def parse_date_text(c: Column | str, trim: bool = False) -> Column:
    """Read ``yyyy-M-d`` text (unpadded month and day allowed) as a date, NULL otherwise.

    With ``trim`` surrounding white space is removed first."""
    c = _col(c)
    if trim:
        c = F.regexp_replace(c, r"^\s+|\s+\z", "")
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def process_dates_for(day: Column, first: str | dt.date, last: str | dt.date, lookback: int = 7) -> Column:
    """Array of the process dates ``first, first+7, ... <= last`` whose lookback window
    ``[D - lookback, D]`` contains ``day``.

    With weekly dates and a 7-day lookback a day lies in at most two windows: the first
    process date on or after it and, when it falls on a process date itself, the next
    one.  The result is computed per row, with no join against a table of dates; ``day``
    is evaluated once and bound to a lambda variable."""
    first_d, last_d = as_date(first), as_date(last)
    start = F.lit(first_d)

    def windows_of(d: Column) -> Column:
        # Smallest D = first + 7k with D >= d, then later dates still within the lookback.
        k = F.greatest(F.ceil(F.datediff(d, start) / F.lit(7)), F.lit(0)).cast("int")
        d1 = F.date_add(start, k * 7)
        candidates = F.array(*[F.date_add(d1, 7 * i) for i in range(lookback // 7 + 1)])
        return F.filter(
            candidates,
            lambda x: x.between(F.lit(first_d), F.lit(last_d)) & (F.date_sub(x, lookback) <= d) & (x >= d),
        )

    return F.flatten(F.transform(F.filter(F.array(day), lambda d: d.isNotNull()), windows_of))


def sunday_on_or_after(day: Column) -> Column:
    """The first Sunday on or after ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sun")
