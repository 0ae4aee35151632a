"""Follow the feed as a stream of weeks, requesting each one once.

The stream's items are process dates; a week appears when its date has come.  Each micro-batch
requests its weeks, keeps the answers and replaces the batches of those that succeed.  Answers
and run status rows are kept below one folder, so that a micro-batch that is repeated after a
stop asks for nothing again and gives its rows the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from obsload import spec
from obsload.plans.feed_jobs import Fetch, load_fetches, week_requests
from obsload.sinks.side_tables import RUNS_SCHEMA, is_missing_path
from obsload.sinks.target import TargetTable
from obsload.sources.http import fetch_feed, store_responses

RUNS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RUNS_SCHEMA.fields) + ", batch_id long"


class WeekRange(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class FeedWeeks(DataSource):
    """Weekly process dates from the option ``first`` to ``last``, each from its day on."""

    @classmethod
    def name(cls) -> str:
        return "feed_weeks"

    def schema(self) -> str:
        return "process_date date"

    def streamReader(self, schema) -> "WeekReader":
        return WeekReader(spec.as_date(self.options["first"]), spec.as_date(self.options["last"]))


class WeekReader(DataSourceStreamReader):
    """Offsets count the weeks since the first one."""

    def __init__(self, first: dt.date, last: dt.date):
        self.first, self.last = first, last

    def initialOffset(self) -> dict:
        return {"week": 0}

    def latestOffset(self) -> dict:
        last = min(self.last, dt.datetime.now(dt.timezone.utc).date())
        return {"week": max(0, (last - self.first).days // 7 + 1)}

    def partitions(self, start: dict, end: dict) -> list[WeekRange]:
        return [WeekRange(start["week"], end["week"])] if start["week"] < end["week"] else []

    def read(self, partition: WeekRange):
        for week in range(partition.start, partition.end):
            yield (self.first + dt.timedelta(days=7 * week),)


def _read_kept(spark: SparkSession, location: str, schema) -> DataFrame:
    """The rows kept at ``location``, none before the first are written."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as e:
        if is_missing_path(e):
            return spark.createDataFrame([], schema)
        raise


def start_feed_load(
    target: TargetTable,
    first: str | dt.date,
    last: str | dt.date,
    location: str,
    checkpoint: str,
    fetch: Fetch = fetch_feed,
    endpoint: str = spec.DEFAULT_ENDPOINT,
    parallel_requests: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Request every week of ``[first, last]`` once and replace its batch in ``target``.

    A week that fails leaves its batch as stored.  ``location`` belongs to this stream, like its
    ``checkpoint``: ``responses`` there keeps the answers and ``runs`` a status row per week."""
    spark = target.spark
    responses, runs, begun = (f"{location}/{name}" for name in ("responses", "runs", "begun"))
    # New ids continue from the largest one at the very start, whatever happened since.
    if _read_kept(spark, begun, "largest_id long").isEmpty():
        spark.createDataFrame([(target.max_id(),)], "largest_id long").coalesce(1).write.mode("append").parquet(begun)
    base = _read_kept(spark, begun, "largest_id long").first()[0]

    def each_batch(weeks: DataFrame, batch_id: int) -> None:
        # At most one row per week.
        dates = spark.createDataFrame(weeks.collect(), "process_date date")
        requests = week_requests(dates, endpoint)
        answered = _read_kept(spark, responses, spec.RESPONSES_SCHEMA).select("url")
        store_responses(fetch(requests.join(answered, "url", "left_anti").repartition(parallel_requests)), responses)
        answers = _read_kept(spark, responses, spec.RESPONSES_SCHEMA).join(requests.select("url"), "url", "left_semi")
        before = _read_kept(spark, runs, RUNS_DDL).where(F.col("batch_id") < batch_id).agg(F.sum("n_loaded")).first()[0] or 0
        status = load_fetches(answers, target, base + before).withColumn("batch_id", F.lit(batch_id).cast("long"))
        status.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(runs)

    spark.dataSource.register(FeedWeeks)
    weeks = spark.readStream.format("feed_weeks").option("first", spec.date_text(first)).option("last", spec.date_text(last)).load()
    writer = weeks.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
