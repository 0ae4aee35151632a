"""A backfill that can be stopped at any moment and restarted until it completes.

The job keeps its progress in a folder that is the same for every attempt:

* ``progress`` - an append-only table of events: ``staged`` once the new rows and their ids
  are fully written, ``done`` per process date once its batch is swapped into the target,
  and ``closed`` once the whole range is.  Every event names the target, the range and the
  staging folder it belongs to.
* ``staged-<attempt>`` - the new rows of the whole range with their final ids.

An attempt first looks for a completed staging of its own target and range that is not
closed; if there is none, as on a first run or after new data landed, it computes one (the
target is still untouched at that point, so the ids come out the same).  It then swaps
in the batches of the range chunk by chunk, skipping dates already marked done.  Between
attempts a batch is either as it was or as its final content.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsload import spec
from obsload.plans.batches import weekly_clean_batches
from obsload.plans.target import range_dates, with_new_ids
from obsload.sinks.side_tables import is_missing_path
from obsload.sinks.target import TargetTable

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("process_date", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


class Progress:
    """The progress table of one restartable job; ``job`` names its target and range."""

    def __init__(self, spark, location: str, job: str):
        self.spark = spark
        self.location = location
        self.job = job

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.location)
        except AnalysisException as e:
            if is_missing_path(e):
                return self.spark.createDataFrame([], PROGRESS_SCHEMA)
            raise

    def record(self, event: str, dates: list[str | None], location: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(event, d, location, self.job, now) for d in dates]
        self.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.location)

    def open_staging(self) -> str | None:
        """The staging folder of an attempt that was stopped before its range was complete."""
        mine = self.read().where(F.col("job") == self.job)
        closed = mine.where(F.col("event") == "closed").select("location")
        rows = mine.where(F.col("event") == "staged").join(closed, "location", "left_anti").orderBy(F.col("recorded_at").desc()).limit(1).collect()
        return rows[0]["location"] if rows else None

    def done_dates(self, staging: str) -> set[str]:
        done = self.read().where((F.col("event") == "done") & (F.col("location") == staging))
        return {r[0] for r in done.select("process_date").distinct().collect()}


def restart_backfill(
    analyses: DataFrame,
    target: TargetTable,
    first: str | dt.date,
    last: str | dt.date,
    job_location: str,
    chunk_weeks: int = 52,
    stop_after_chunks: int | None = None,
) -> None:
    """Replace every weekly batch of ``[first, last]`` with its clean batch, resumably.

    ``job_location`` must be the same for every attempt of the same job.  Jobs on other
    targets or ranges may share it, and a run after a completed one starts afresh.
    ``stop_after_chunks`` stops the attempt early, as an interruption would."""
    spark = analyses.sparkSession
    progress = Progress(spark, f"{job_location}/progress", f"{target.name} {spec.date_text(first)} {spec.date_text(last)}")
    staged_at = progress.open_staging()
    if staged_at is None:
        staged_at = f"{job_location}/staged-{uuid.uuid4().hex[:12]}"
        rows = with_new_ids(weekly_clean_batches(analyses, first, last), target.max_id())
        rows.write.mode("errorifexists").partitionBy("process_date").parquet(staged_at)
        progress.record("staged", [None], staged_at)
    staged = spark.read.schema(spec.TARGET_SCHEMA).parquet(staged_at).select(*spec.TARGET_COLUMNS)

    done = progress.done_dates(staged_at)
    todo = [d for d in range_dates(first, last) if d not in done]
    chunks = [todo[i : i + chunk_weeks] for i in range(0, len(todo), chunk_weeks)]
    for n, chunk in enumerate(chunks):
        if stop_after_chunks is not None and n >= stop_after_chunks:
            return
        target.replace_batches(staged, chunk)
        progress.record("done", chunk, staged_at)
    progress.record("closed", [None], staged_at)
