"""Threshold limits, configured as text, read as 32-bit floats."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a fraction alone.
NUMBER_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERN = "^" + NUMBER_BODY + r"\z"


def limit_value(text: Column | str) -> Column:
    """Limit text with surrounding spaces removed, read as a float; NULL when it is
    null, empty or not a plain decimal number (such as ``fast``)."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("float"))


def python_limit(text: str | None) -> float:
    """Validate one limit given as a Python value, the same way as :func:`limit_value`."""
    if text is None or not re.fullmatch(NUMBER_BODY, str(text).strip(" ")):
        raise ValueError(f"threshold limit is not a number: {text!r}")
    return float(str(text).strip(" "))
