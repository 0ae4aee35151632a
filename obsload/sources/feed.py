"""The feed API's responses as tables: requests, the response gate and decoded records.

A response row is ``(fetch_id, process_date, url, status, fetched_at, body)``.  Bodies are
decoded on the executors with Spark's JSON functions: the gate checks the status and the
body's shape, and accepted bodies are exploded to one row per record, typed by the
declared feed schema (JSON integers become floats, ``NaN`` stays NaN, unknown keys are
ignored, escapes are decoded).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsload import spec
from obsload.functions.times import event_timestamp, parse_date_text
from obsload.operators.filters import complete_condition
from obsload.sinks.target import stage

_ELEMENTS = T.ArrayType(T.StringType())
_OBJECTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
_FIELDS = T.MapType(T.StringType(), T.VariantType())


# -- run requests ---------------------------------------------------------------------
def resolve_process_date(requests: DataFrame, lookback: int = spec.LOOKBACK_DAYS) -> DataFrame:
    """Each request's validated process date and window.  Text is trimmed and must be
    ``yyyy-M-d`` naming a real date; a null text means the date of ``requested_at``."""
    d = F.when(F.col("process_date").isNull(), F.col("requested_at").cast("date")).otherwise(
        parse_date_text("process_date", trim=True)
    )
    return requests.select(
        "run_id",
        d.isNotNull().alias("valid"),
        d.cast("string").alias("process_date"),
        F.date_sub(d, lookback).alias("start_date"),
        d.alias("end_date"),
    )


def request_url(
    start: Column,
    end: Column,
    endpoint: str = spec.DEFAULT_ENDPOINT,
    min_speed: float = spec.MIN_SPEED,
    min_half_angle: float = spec.MIN_HALF_ANGLE,
    catalog: str = spec.CATALOG_ALL,
) -> Column:
    """The request URL for a window and the fixed filters; the access key is never part of it."""
    fixed = f"&mostAccurateOnly=true&speed={min_speed:g}&halfAngle={min_half_angle:g}&catalog={catalog}"
    return F.concat(F.lit(f"{endpoint}?startDate="), start.cast("string"), F.lit("&endDate="), end.cast("string"), F.lit(fixed))


def feed_request_urls(requests: DataFrame, endpoint: str = spec.DEFAULT_ENDPOINT) -> DataFrame:
    """One request URL per valid run request."""
    r = resolve_process_date(requests).where("valid")
    return r.select("run_id", "process_date", request_url(F.col("start_date"), F.col("end_date"), endpoint).alias("url"))


# -- the gate ---------------------------------------------------------------------------
def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def _is_one_value(body: Column) -> Column:
    """Whether all of ``body`` is one JSON value.  A parser stops after the first value, so
    text after it only shows as an error, or as a second value, inside a larger one."""
    strict = {"allowSingleQuotes": "false"}
    inside = F.from_json(F.concat(F.lit('{"b":'), body, F.lit("}")), "b string", strict)["b"]
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    return F.coalesce(inside.isNotNull() & (F.size(values) == 1), F.lit(False))


def gate_reason(status: Column, body: Column, elements: Column | None = None) -> Column:
    """NULL when the response is usable: status 200 and a body that is a JSON array whose
    elements are all objects.  Otherwise the first reason that applies: no_response,
    http_<status>, empty_body, malformed_json, not_array.

    ``elements`` is the body already parsed as an array of raw JSON texts, when the caller
    has it, so the body is not parsed for it again."""
    stripped = _strip(body)
    bracketed = stripped.startswith("[") & stripped.endswith("]")
    if elements is None:
        elements = F.from_json(body, _ELEMENTS)
    objects = F.from_json(body, _OBJECTS)
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(body.isNull() | (stripped == ""), F.lit("empty_body"))
        .when(~_is_one_value(body), F.lit("malformed_json"))
        .when(bracketed & F.forall(objects, lambda o: o.isNotNull()), F.lit(None).cast("string"))
        .when(bracketed & elements.isNotNull(), F.lit("not_array"))
        .when(bracketed, F.lit("malformed_json"))
        .when(F.try_parse_json(body).isNotNull(), F.lit("not_array"))
        .otherwise(F.lit("malformed_json"))
    )


def response_gate(responses: DataFrame) -> DataFrame:
    """Accept or reject every response before any record is read."""
    reason = gate_reason(F.col("status"), F.col("body"))
    return spread_bodies(responses).select("fetch_id", "process_date", "status", reason.isNull().alias("ok"), reason.alias("reason"))


# -- records ----------------------------------------------------------------------------
def spread_bodies(responses: DataFrame) -> DataFrame:
    """Spread responses over the cluster before decoding, as a few large bodies in one file
    would otherwise be decoded by one task.  ``fetch_id`` is unique, so no key is hot."""
    return responses.repartition(responses.sparkSession.sparkContext.defaultParallelism, "fetch_id")


def decode_bodies(df: DataFrame, status: Column, keep: list[str], keep_raw: bool = False) -> DataFrame:
    """One row per row of ``df`` (column ``body``): ``keep``, ``gate`` (see
    :func:`gate_reason`) and ``records``, an array of structs with the declared fields (and
    ``_elem``, the raw record, with ``keep_raw``); null for rejected bodies.

    Each body is split into its elements once and each element parsed once."""
    parsed = df.select(*keep, status.alias("_status"), "body", F.from_json(F.col("body"), _ELEMENTS).alias("_elements"))
    gated = parsed.select(*keep, "_elements", gate_reason(F.col("_status"), F.col("body"), F.col("_elements")).alias("gate"))

    def record(element: Column) -> Column:
        fields = F.from_json(element, spec.FEED_SCHEMA).alias("fields")
        return F.struct(fields, element.alias("_elem")) if keep_raw else F.struct(fields)

    return gated.select(*keep, "gate", F.when(F.col("gate").isNull(), F.transform("_elements", record)).alias("records"))


def explode_records(decoded: DataFrame, keep: list[str], keep_raw: bool = False) -> DataFrame:
    """One row per decoded record: ``keep``, ``src_seq`` (position from 1) and its fields.

    The array is guarded by a condition, as Spark would otherwise decode every body once
    more to filter out the empty arrays."""
    accepted = F.when(F.col("gate").isNull(), F.col("records"))
    rows = decoded.select(*keep, F.posexplode(accepted).alias("_pos", "_record"))
    fields = [F.col("_record.fields")[f].alias(f) for f in spec.FEED_FIELDS]
    return rows.select(*keep, (F.col("_pos") + 1).cast("long").alias("src_seq"), *fields, *(["_record._elem"] if keep_raw else []))


def decode_responses(responses: DataFrame, keep_raw: bool = False, spread: bool = True) -> DataFrame:
    """Every response decoded: fetch_id, process_date (``yyyy-MM-dd``, or the raw text when it
    is not a date), ``_date`` (date or NULL), gate and records.  ``spread`` spreads the bodies
    over the cluster first (see :func:`spread_bodies`)."""
    decoded = decode_bodies(spread_bodies(responses) if spread else responses, F.col("status"), ["fetch_id", "process_date"], keep_raw)
    date = parse_date_text("process_date")
    return decoded.withColumns({"_date": date, "process_date": F.coalesce(date.cast("string"), F.col("process_date"))})


def json_records(responses: DataFrame, keep_raw: bool = False, spread: bool = True) -> DataFrame:
    """One typed row per record of every accepted response.

    Columns: fetch_id, process_date (``yyyy-MM-dd`` or NULL), src_seq, the 11 fields
    (and ``_elem``, the raw record, with ``keep_raw``)."""
    rows = explode_records(decode_responses(responses, keep_raw, spread), ["fetch_id", "_date"], keep_raw)
    return rows.withColumn("_date", F.col("_date").cast("string")).withColumnRenamed("_date", "process_date")


def record_flags() -> dict[str, Column]:
    """Per-record checks of the weekly run on decoded fields."""
    missing = F.lit(False)
    for f in spec.REQUIRED_FIELDS:
        missing = missing | F.col(f).isNull()
    parsed = event_timestamp("time21_5")
    return {
        "missing_required": missing,
        "unparsed_time": F.col("time21_5").isNotNull() & parsed.isNull(),
        "bad_time": complete_condition() & parsed.isNull(),
    }


def enforce_schema(responses: DataFrame) -> DataFrame:
    """Per accepted response: records, records missing a required field, records whose
    time does not parse, and whether the batch may proceed."""
    flags = record_flags()
    accepted = responses.where(gate_reason(F.col("status"), F.col("body")).isNull()).select("fetch_id")
    counts = (
        json_records(responses)
        .groupBy("fetch_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(flags["missing_required"]).alias("n_missing_required"),
            F.count_if(flags["unparsed_time"]).alias("n_unparsed_time"),
        )
    )
    out = accepted.join(counts, "fetch_id", "left").select(
        "fetch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_records", "n_missing_required", "n_unparsed_time")]
    )
    return out.withColumn("accepted", F.col("n_missing_required") == 0)


def schema_drift_report(responses: DataFrame) -> DataFrame:
    """Field names and value kinds that accepted records carry, against the declared schema."""
    spark = responses.sparkSession
    records = stage(json_records(responses, keep_raw=True).select("_elem"), spark, "drift-records")
    entries = records.select(F.explode(F.from_json("_elem", _FIELDS)).alias("field", "value"))
    # Numbers with a fraction or an exponent become decimals or doubles.
    is_integer = F.schema_of_variant("value") == "BIGINT"
    per_field = entries.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.is_variant_null("value")).alias("n_null_present"),
        F.count_if(is_integer).alias("n_integer"),
    )
    total = records.count()
    declared = spark.createDataFrame([(f,) for f in spec.FEED_FIELDS], "field string")
    present = F.coalesce(F.col("n_present"), F.lit(0))
    return per_field.join(declared, "field", "full").select(
        "field",
        F.col("field").isin(*spec.FEED_FIELDS).alias("declared"),
        present.cast("long").alias("n_present"),
        (F.lit(total) - present + F.coalesce(F.col("n_null_present"), F.lit(0))).cast("long").alias("n_null"),
        F.coalesce(F.col("n_integer"), F.lit(0)).cast("long").alias("n_integer"),
    )


# -- choosing a fetch -------------------------------------------------------------------
def latest_fetch(responses: DataFrame) -> DataFrame:
    """Per process date (texts read as dates, unpadded allowed): the fetch a run uses,
    the latest ``fetched_at`` with ties to the highest ``fetch_id``, and how many fetches
    the date had.  One aggregation, partially combined before the shuffle."""
    d = parse_date_text("process_date")
    return (
        responses.where(d.isNotNull())
        .groupBy(d.cast("string").alias("process_date"))
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.max(F.struct("fetched_at", "fetch_id", "status")).alias("_c"),
        )
        .select("process_date", "_c.fetch_id", "_c.status", "_c.fetched_at", "n_fetches")
    )
