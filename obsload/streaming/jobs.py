"""Streaming jobs: keep clean batches, deduplicated keys, alert counts, late-row flags
and run statuses current while landed data arrives.

Deduplication needs no state between micro-batches.  Each one is deduplicated by itself and
then compared with what is stored, where every row keeps its ``src_seq``: the lowest wins,
however rows are split into micro-batches or ordered within them, and a redelivered row
changes nothing.  So a stream can run for years, and a row that comes years late still finds
its batch.  Writes are idempotent (whole batches replaced at once, or a folder per
micro-batch), so a micro-batch replayed after a restart from the checkpoint neither loses nor
repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from obsload import spec
from obsload.functions.times import event_timestamp
from obsload.operators.dedup import keep_first
from obsload.operators.ids import running_aggregate
from obsload.operators.quality import Rule, rule_counts
from obsload.plans.batches import weekly_clean_batches
from obsload.plans.feed_jobs import run_status
from obsload.sinks.side_tables import RUNS_SCHEMA
from obsload.sinks.target import TargetTable, stage

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("datetime_event", T.StringType()),
        T.StructField("type_event", T.StringType()),
        T.StructField("catalog_event", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("isMostAccurate", T.BooleanType()),
        T.StructField("associatedCMEID", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("halfAngle", T.FloatType()),
        T.StructField("speed", T.FloatType()),
        T.StructField("date_event", T.StringType()),
        T.StructField("time_event", T.StringType()),
        T.StructField("process_date", T.StringType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("process_date", T.StringType()),
    ]
)

# Clean batches as a stream stores them, with what decides between rows of one event time.
STORED_CLEAN_SCHEMA = T.StructType([T.StructField("src_seq", T.LongType()), *CLEAN_SCHEMA.fields])


# -- sources ----------------------------------------------------------------------------
def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _run(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


# -- clean batches ----------------------------------------------------------------------
def merge_clean_rows(rows: DataFrame, table: TargetTable, first: str | dt.date, last: str | dt.date) -> list[str]:
    """Merge landed analyses into the stored clean batches, reading and rewriting only the
    batches that ``rows`` belong to.  Returns the process dates rewritten."""
    clean = weekly_clean_batches(rows.withColumn("_seq", F.col("src_seq")), first, last, keep=["_seq"])
    fresh = stage(clean.withColumnRenamed("_seq", "src_seq"), rows.sparkSession, "stream-updates")
    touched = sorted(r[0] for r in fresh.select("process_date").distinct().collect())
    if touched:
        stored = table.read().where(F.col("process_date").isin(*touched))
        table.replace_batches(keep_first(stored.unionByName(fresh), ["process_date", "datetime_event"]), touched)
    return touched


def start_clean_load(
    stream: DataFrame,
    table: TargetTable,
    checkpoint: str,
    first: str | dt.date = spec.DEFAULT_FIRST_DATE,
    last: str | dt.date = spec.DEFAULT_LAST_DATE,
    rules: list[Rule] | None = None,
    counts: TargetTable | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every weekly clean batch of ``[first, last]`` current in ``table`` (see
    :func:`clean_table`).  With ``rules``, also keep the per-batch rule counts current in
    ``counts`` (see :func:`counts_table`)."""
    table.ensure()

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        touched = merge_clean_rows(rows, table, first, last)
        if counts is not None and touched:
            batches = table.read().where(F.col("process_date").isin(*touched))
            c = rule_counts(batches, rules or []).select(F.col("rule_name").alias("rule"), "n_records", "process_date")
            counts.replace_batches(c, touched)

    return _run(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def clean_table(spark: SparkSession, name: str, location: str) -> TargetTable:
    """The table of clean batches that a stream keeps current."""
    return TargetTable(spark, name, location, schema=STORED_CLEAN_SCHEMA)


def read_clean(table: TargetTable) -> DataFrame:
    """The stored clean batches, with the columns of a clean batch."""
    return table.read().select(*CLEAN_SCHEMA.fieldNames())


def counts_table(spark: SparkSession, name: str, location: str) -> TargetTable:
    """The table of rule counts that a stream keeps current."""
    return TargetTable(spark, name, location, schema=COUNTS_SCHEMA, row_key="rule").ensure()


def read_counts(counts: TargetTable) -> DataFrame:
    """Running counts above zero: process_date, rule, n_records."""
    return counts.read().where(F.col("n_records") > 0).select("process_date", "rule", "n_records")


# -- deduplication by key ---------------------------------------------------------------
def start_dedup_by_key(stream: DataFrame, out_location: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per exact event-time text (nulls dropped), the row with the lowest ``src_seq``.

    Every micro-batch writes its own winners to ``batch_id=<n>`` under ``out_location``,
    replacing that folder if the batch is replayed; :func:`read_dedup` decides between them."""

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        winners = keep_first(rows.where(F.col("time21_5").isNotNull()), ["time21_5"]).withColumn("batch_id", F.lit(batch_id).cast("long"))
        winners.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_location)

    return _run(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def read_dedup(spark: SparkSession, out_location: str) -> DataFrame:
    """One row per event-time text from all micro-batches so far."""
    winners = spark.read.schema(spec.ANALYSES_SCHEMA).parquet(out_location)
    return keep_first(winners, ["time21_5"]).select(*spec.ANALYSES_SCHEMA.fieldNames())


# -- late analyses ----------------------------------------------------------------------
LATE_SCHEMA = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("time21_5", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("watermark", T.TimestampNTZType()),
    ]
)

WATERMARK_STATE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("last_landed", T.TimestampNTZType()),
        T.StructField("max_before_last", T.TimestampNTZType()),
        T.StructField("max_at_last", T.TimestampNTZType()),
    ]
)


def _ntz(text: str | None):
    """A zone-free timestamp literal from its text form (NULL stays NULL)."""
    return F.lit(text).cast("timestamp_ntz")


def _previous_state(spark: SparkSession, state_location: str, batch_id: int):
    """The watermark state left by the latest earlier micro-batch, timestamps as text."""
    try:
        rows = (
            spark.read.schema(WATERMARK_STATE_SCHEMA)
            .parquet(state_location)
            .where(F.col("batch_id") < batch_id)
            .orderBy(F.col("batch_id").desc())
            .limit(1)
            .select(*[F.col(c).cast("string").alias(c) for c in ("last_landed", "max_before_last", "max_at_last")])
            .collect()
        )
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
    return rows[0].asDict() if rows else None


def _latest(*values: str | None) -> str | None:
    # Timestamps cast to text sort in time order, so the latest is the largest text.
    present = [v for v in values if v is not None]
    return max(present) if present else None


def flag_late(rows: DataFrame, state: dict | None, delay_days: int) -> tuple[DataFrame, tuple | None]:
    """Late rows of one micro-batch (in landed order after the rows of ``state``) and the
    state that follows it.  A row's watermark is the latest event time among rows that
    landed strictly earlier, minus the delay.

    Timestamps cross to the driver only as text and come back through a zone-free cast,
    so the session time zone never shifts them."""
    parsed = rows.select("src_seq", "time21_5", "landed_at", event_timestamp("time21_5").alias("_ts")).where(F.col("_ts").isNotNull())
    # Used several times below; parsing the times is most of the work.
    parsed = stage(parsed, rows.sparkSession, "late-input")
    per_instant = parsed.groupBy("landed_at").agg(F.max("_ts").alias("_max_ts"))
    earlier = running_aggregate(per_instant, ["landed_at"], "_max_ts", "_max_before", "max")
    if state is not None:
        carried = F.when(
            F.col("landed_at") > _ntz(state["last_landed"]),
            F.greatest(_ntz(state["max_before_last"]), _ntz(state["max_at_last"])),
        ).otherwise(_ntz(state["max_before_last"]))
        earlier = earlier.withColumn("_max_before", F.greatest(F.col("_max_before"), carried))
    marks = earlier.select("landed_at", (F.col("_max_before") - F.make_dt_interval(F.lit(delay_days))).alias("watermark"))
    late = (
        parsed.join(marks, "landed_at")
        .where(F.col("_ts") < F.col("watermark"))
        .select("src_seq", "time21_5", "landed_at", "watermark")
        .distinct()
    )
    summary = per_instant.agg(
        F.max("landed_at").cast("string").alias("last"),
        F.max_by("_max_ts", "landed_at").cast("string").alias("at_last"),
    ).collect()[0]
    last = summary["last"]
    if last is None:
        carried_state = None if state is None else (state["last_landed"], state["max_before_last"], state["max_at_last"])
        return late, carried_state
    at_last = summary["at_last"]
    before_last = (
        per_instant.where(F.col("landed_at") < _ntz(last)).agg(F.max("_max_ts").cast("string")).collect()[0][0]
    )
    if state is not None:
        if state["last_landed"] == last:
            at_last = _latest(at_last, state["max_at_last"])
            before_last = _latest(before_last, state["max_before_last"])
        else:
            before_last = _latest(before_last, state["max_before_last"], state["max_at_last"])
    return late, (last, before_last, at_last)


def start_late_analyses(
    stream: DataFrame,
    late_location: str,
    state_location: str,
    checkpoint: str,
    delay_days: int = 14,
    available_now: bool = True,
) -> StreamingQuery:
    """Route analyses that arrive behind the event-time watermark to a side table."""
    spark = stream.sparkSession

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        state = _previous_state(spark, state_location, batch_id)
        late, new_state = flag_late(rows, state, delay_days)
        late.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(late_location)
        if new_state is not None:
            text_schema = "batch_id bigint, last_landed string, max_before_last string, max_at_last string"
            state_row = spark.createDataFrame([(batch_id, *new_state)], text_schema).select(
                "batch_id", *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("last_landed", "max_before_last", "max_at_last")]
            )
            state_row.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(state_location)

    return _run(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def read_late(spark: SparkSession, late_location: str) -> DataFrame:
    schema = T.StructType([*LATE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(late_location).select(*LATE_SCHEMA.fieldNames()).distinct()


# -- run status -------------------------------------------------------------------------
def start_run_status(stream: DataFrame, runs_location: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append one run status row per arriving fetch; a fetch's row depends on it alone."""

    def each_batch(responses: DataFrame, batch_id: int) -> None:
        run_status(responses).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(runs_location)

    return _run(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def read_runs(spark: SparkSession, runs_location: str) -> DataFrame:
    schema = T.StructType([*RUNS_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(runs_location).select(*RUNS_SCHEMA.fieldNames())
