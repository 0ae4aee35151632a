"""Declared schemas, column names and default parameters of the CME load job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The 11 fields of one analysis record as the feed API returns it, in feed order.
FEED_FIELDS = [
    "time21_5",
    "type",
    "catalog",
    "note",
    "link",
    "isMostAccurate",
    "associatedCMEID",
    "latitude",
    "longitude",
    "halfAngle",
    "speed",
]

# Fields that a record must carry with a non-null value for its batch to load.
REQUIRED_FIELDS = ["time21_5", "type", "isMostAccurate", "latitude", "longitude", "halfAngle", "speed"]

# Fields the feed may leave null; a null still keeps the record out of the clean batch.
OPTIONAL_FIELDS = ["catalog", "note", "link", "associatedCMEID"]

FLOAT_FIELDS = ["latitude", "longitude", "halfAngle", "speed"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("time21_5", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("catalog", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("isMostAccurate", T.BooleanType()),
        T.StructField("associatedCMEID", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("halfAngle", T.FloatType()),
        T.StructField("speed", T.FloatType()),
    ]
)

# Landed analyses: the feed fields plus where and when each record landed.
ANALYSES_SCHEMA = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        *FEED_SCHEMA.fields,
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("process_date", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

RUN_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("process_date", T.StringType()),
        T.StructField("trigger", T.StringType()),
    ]
)

THRESHOLD_RULES_SCHEMA = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("limit_text", T.StringType()),
    ]
)

# Feed field -> target column for the three renamed fields.
RENAMES = {"time21_5": "datetime_event", "type": "type_event", "catalog": "catalog_event"}

# Columns of a clean batch, in the order the cleaning step emits them.
CLEAN_COLUMNS = [
    "datetime_event",
    "type_event",
    "catalog_event",
    "note",
    "link",
    "isMostAccurate",
    "associatedCMEID",
    "latitude",
    "longitude",
    "halfAngle",
    "speed",
    "date_event",
    "time_event",
    "process_date",
]

# The target table, in its declared column order.
TARGET_SCHEMA = T.StructType(
    [
        T.StructField("datetime_event", T.StringType()),
        T.StructField("type_event", T.StringType()),
        T.StructField("catalog_event", T.StringType()),
        T.StructField("date_event", T.StringType()),
        T.StructField("time_event", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("isMostAccurate", T.BooleanType()),
        T.StructField("associatedCMEID", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("halfAngle", T.FloatType()),
        T.StructField("speed", T.FloatType()),
        T.StructField("id", T.LongType()),
        T.StructField("process_date", T.StringType()),
    ]
)
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]

# Target columns declared NOT NULL, and text columns declared VARCHAR(256).
TARGET_NOT_NULL = ["datetime_event", "type_event", "isMostAccurate", "latitude", "longitude", "halfAngle", "speed", "id"]
TARGET_TEXT = [
    "datetime_event",
    "type_event",
    "catalog_event",
    "date_event",
    "time_event",
    "note",
    "link",
    "associatedCMEID",
    "process_date",
]
TEXT_WIDTH = 256

# Filters the weekly request asks the feed to apply.
LOOKBACK_DAYS = 7
MIN_SPEED = 500.0
MIN_HALF_ANGLE = 30.0
CATALOG_ALL = "ALL"
NOTE_LENGTH = 255

DEFAULT_PROCESS_DATE = "2019-07-14"
DEFAULT_FIRST_DATE = "2016-01-03"
DEFAULT_LAST_DATE = "2025-12-21"
DEFAULT_PROFILE = "default"
DEFAULT_ENDPOINT = "https://feed.example.invalid/v1/CMEAnalysis"

# Alert texts of the two threshold rules: rule name, subject and message label.
RULE_SUBJECTS = {
    "max_speed": "CME ETL MAX SPEED EXCEEDED",
    "max_half_angle": "CME ETL MAX HALF ANGLE EXCEEDED",
}
RULE_LABELS = {"max_speed": "Max speed", "max_half_angle": "Max half angle"}
RULE_COLUMNS = ["speed", "halfAngle"]

# Run status texts.
STATUS_OK_SUBJECT = "[OK] CME ETL finished successfully"
STATUS_ERROR_SUBJECT = "[ERROR] CME ETL"
STATUS_BODY_PREFIX = "DAG finished with status: "


def as_date(value: str | dt.date) -> dt.date:
    """Return ``value`` as a date; text must be ``yyyy-M-d``, the month and day of one or two digits."""
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    parts = text.split("-")
    if len(parts) != 3 or len(parts[0]) != 4 or not all(p.isdigit() for p in parts) or max(map(len, parts[1:])) > 2:
        raise ValueError(f"not a process date: {value!r}")
    return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))


def date_text(value: str | dt.date) -> str:
    """Normalise a process date to ``yyyy-MM-dd``, raising on anything that is not a date."""
    return as_date(value).isoformat()
