"""Text width expressions: character counts are Unicode code points, byte counts UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_length(c: Column | str) -> Column:
    return F.char_length(c)


def byte_length(c: Column | str) -> Column:
    return F.octet_length(c)


def truncate_text(c: Column | str, n: int) -> Column:
    """The first ``n`` code points of ``c``, untrimmed; NULL stays NULL."""
    return F.substring(c, 1, n)
