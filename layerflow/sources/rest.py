"""A paged JSON feed as a Spark data source.

Pages ``first``..``last`` of a URL template are split into ranges, one range per
input partition, so executors fetch pages in parallel; each response body (a JSON
array of records) becomes one row.  Requests are anonymous GETs with a
timeout and a pause between requests within a partition.  A page that fails is asked for
again, up to ``attempts`` times; one that never succeeds gives a row with its last status
(NULL if there was no answer) and an empty body, and doesn't stop the others.
Bodies are returned as text, so the records are parsed by Spark's own JSON
functions (see ``records_of_pages``).

Usage::

    spark.dataSource.register(PagedFeedSource)
    pages = (spark.read.format("paged_feed")
             .option("url", "https://api.example/breweries?page={page}")
             .option("first", 1).option("last", 250).option("partitions", 8).load())
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from layerflow.sources.pages import body_records
from layerflow.functions.feed import FEED_FIELDS


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.first = int(options.get("first", 1))
        self.last = int(options["last"])
        self.parts = max(1, min(int(options.get("partitions", 8)), self.last - self.first + 1))
        self.timeout = float(options.get("timeout_seconds", 100))
        self.pause = float(options.get("pause_seconds", 0.01))
        self.attempts = max(1, int(options.get("attempts", 3)))

    def partitions(self):
        n = self.last - self.first + 1
        step = -(-n // self.parts)
        return [PageRange(a, min(a + step - 1, self.last)) for a in range(self.first, self.last + 1, step)]

    def ask(self, page: int) -> tuple[int | None, str]:
        """Status and body of one request."""
        try:
            with urllib.request.urlopen(self.url.format(page=page), timeout=self.timeout) as resp:
                return getattr(resp, "status", None) or 200, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, ""
        except (OSError, http.client.HTTPException):  # no or half an answer
            return None, ""

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            for attempt in range(1, self.attempts + 1):
                status, body = self.ask(page)
                time.sleep(self.pause * attempt)
                if status == 200:
                    break
            yield (page, attempt, status, body)


class PagedFeedSource(DataSource):
    """Reads pages of a paged JSON feed: one row (page_no, attempts, status, body) per page."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return "page_no int, attempts int, status int, body string"

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(self.options)


def records_of_pages(pages: DataFrame) -> DataFrame:
    """One row per record of the fetched pages: page_no, item_no and the feed fields."""
    exploded = pages.select("page_no", F.posexplode(body_records(F.col("body"))).alias("item_no", "r"))
    return exploded.select("page_no", F.col("item_no").cast("int"), *[F.col("r")[f].alias(f) for f in FEED_FIELDS])
