"""Column functions: event-time parsing, process dates, text widths and rule limits."""

from obsload.functions.times import (
    event_date,
    event_time_parts,
    event_timestamp,
    parse_date_text,
    process_dates_for,
)
from obsload.functions.text import byte_length, char_length, truncate_text
from obsload.functions.rules import limit_value

__all__ = [
    "event_date",
    "event_time_parts",
    "event_timestamp",
    "parse_date_text",
    "process_dates_for",
    "byte_length",
    "char_length",
    "truncate_text",
    "limit_value",
]
