"""A Spark data source that fetches a paged JSON feed, one page range per task.

``spark.read.format("paged_json_feed")`` fetches pages ``skip = start,
start + page_size, ... < stop`` from a URL template such as
``https://host/path?skip={skip}&limit={limit}`` and yields one row per
response in the raw page layout (page_id, requested_skip, requested_limit,
fetched_at, http_status, body) that ``land_feed_pages`` consumes.  Page
ranges are split into input partitions, so executors fetch in parallel;
each request is retried on 429 and 5xx with exponential back-off.  Every
URL scheme ``urllib`` supports works, ``file://`` included, which lets a
recorded set of responses be replayed without a server.

Register once per session with ``register_paged_feed(spark)``.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "page_id bigint, requested_skip int, requested_limit int, fetched_at timestamp, http_status int, body string"
)

# The source's code runs on executors that need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PageRange(InputPartition):
    """Pages with ``first <= skip < last`` (in steps of the page size)."""

    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


def fetch(url: str, timeout: float, retries: int, backoff: float) -> tuple[int, str | None]:
    """(status, body) of one request; error responses keep their body, failures have none."""
    attempt = 0
    while True:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                return status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", "replace") if err.fp else None
        except urllib.error.URLError as err:
            missing = isinstance(err.reason, FileNotFoundError) or "No such file" in str(err.reason)
            status, body = (404 if missing else 503), None
        if status not in (429, 500, 502, 503, 504) or attempt >= retries:
            return status, body
        time.sleep(backoff * (2**attempt))
        attempt += 1


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.start = int(options.get("start", "0"))
        self.stop = int(options["stop"])
        self.page_size = int(options.get("page_size", "100"))
        self.pages_per_task = int(options.get("pages_per_task", "10"))
        self.page_id_base = int(options.get("page_id_base", "0"))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "2"))
        self.backoff = float(options.get("backoff", "1.0"))

    def partitions(self) -> list[PageRange]:
        step = self.page_size * self.pages_per_task
        return [PageRange(s, min(s + step, self.stop)) for s in range(self.start, self.stop, step)]

    def read(self, partition: PageRange):
        for skip in range(partition.first, partition.last, self.page_size):
            url = self.url.format(skip=skip, limit=self.page_size)
            status, body = fetch(url, self.timeout, self.retries, self.backoff)
            fetched = dt.datetime.now(dt.timezone.utc)
            page_id = self.page_id_base + (skip - self.start) // self.page_size
            yield (page_id, skip, self.page_size, fetched, status, body)


class PagedFeedDataSource(DataSource):
    """Options: url (template with {skip} and {limit}), stop, start=0, page_size=100,
    pages_per_task=10, page_id_base=0, timeout=30, retries=2, backoff=1.0."""

    @classmethod
    def name(cls) -> str:
        return "paged_json_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedFeedReader:
        return PagedFeedReader(self.options)


def register_paged_feed(spark: SparkSession) -> None:
    spark.dataSource.register(PagedFeedDataSource)
