"""The feed API as a Spark data source: one input partition per weekly window.

``spark.read.format("cme_feed").option("dates", "2019-07-07,2019-07-14").load()`` sends
one request per process date, in parallel across tasks, and returns one response row per
date.  The transport and the access key are bound when the source is built, so the key
is added only when a request is sent and never appears in options, plans or output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from obsload import spec
from obsload.sources.http import Transport, urllib_transport

FEED_SOURCE_SCHEMA = "process_date string, url string, status int, fetched_at timestamp_ntz, body string"


def window_url(process_date: dt.date, endpoint: str = spec.DEFAULT_ENDPOINT, lookback: int = spec.LOOKBACK_DAYS) -> str:
    """The request URL of one weekly window with the fixed request filters."""
    start = process_date - dt.timedelta(days=lookback)
    return (
        f"{endpoint}?startDate={start.isoformat()}&endDate={process_date.isoformat()}"
        f"&mostAccurateOnly=true&speed={spec.MIN_SPEED:g}&halfAngle={spec.MIN_HALF_ANGLE:g}&catalog={spec.CATALOG_ALL}"
    )


def feed_data_source(transport: Transport | None = None, api_key: str | None = None, name: str = "cme_feed"):
    """A data source class, to pass to ``spark.dataSource.register``, that fetches the
    feed through ``transport`` (default: ``urllib`` with retries)."""
    send = transport or urllib_transport()

    class FeedWindow(InputPartition):
        def __init__(self, process_date: str):
            super().__init__(process_date)
            self.process_date = process_date

    class FeedReader(DataSourceReader):
        def __init__(self, options: dict):
            self.dates = [spec.date_text(d) for d in options.get("dates", "").split(",") if d.strip()]
            self.endpoint = options.get("endpoint", spec.DEFAULT_ENDPOINT)

        def partitions(self):
            return [FeedWindow(d) for d in self.dates]

        def read(self, partition: FeedWindow):
            url = window_url(spec.as_date(partition.process_date), self.endpoint)
            status, body = send(url if not api_key else f"{url}&api_key={api_key}")
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield (partition.process_date, url, status, fetched_at, body)

    class FeedSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return FEED_SOURCE_SCHEMA

        def reader(self, schema):
            return FeedReader(self.options)

    return FeedSource
