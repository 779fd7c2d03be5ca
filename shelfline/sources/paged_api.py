"""Paging through a product API per category and landing every raw reply.

The API is a Python data source of Spark: the categories to pull, at most as many as
one category tree has, are spread over its partitions, and each task follows the link
chains of its categories.  Page 1 names the number of pages; each further page is asked
for by the ``nextPage`` link of the page before it.  The API key that such a link
carries is redacted before a body is stored.

Reading the source calls the API, and so does every repeated attempt and action.
:func:`land_pages` therefore stores the replies once; jobs run on what has landed, and
a run whose replies have landed is never asked for again.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import time
from collections.abc import Callable, Iterator
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shelfline.sources import sinks
from shelfline.sources.tables import ITEM_PAGES

LANDED_SCHEMA = "run_id bigint, category_id string, page_no int, fetched_at timestamp_ntz, body string"

#: fetch(category_id, page_no, link) gives the body of a reply, or the body and the time it was fetched.
#: ``link`` is None for page 1, else the previous page's nextPage without its API key.
Fetch = Callable[[str, int, str | None], "str | tuple[str, dt.datetime]"]

_KEY = re.compile(r"(apiKey=)[^&\"\\\\]*")
_KEY_PARAMETER = re.compile(r"(?:(?<=\?)apiKey=[^&#]*&?|&apiKey=[^&#]*)")


def redact_api_key(body: str) -> str:
    return _KEY.sub(r"\g<1>REDACTED", body)


def page_address(base: str, category_id: str, link: str | None, api_key: str) -> str:
    """Address of a category's first page, or of the page that ``link`` leads to."""
    if link is None:
        return f"{base}/v1/paginated/items?{urlencode({'category': category_id, 'apiKey': api_key})}"
    return f"{base}{link}{'&' if '?' in link else '?'}{urlencode({'apiKey': api_key})}"


def http_fetch(base: str, api_key: str, timeout: float = 60.0) -> Fetch:
    """Fetch pages from a live API.  A reply that isn't a success fails the task, which Spark then repeats."""
    def fetch(category_id: str, page_no: int, link: str | None) -> str:
        with urlopen(page_address(base, category_id, link, api_key), timeout=timeout) as reply:
            return reply.read().decode("utf-8", "replace")

    return fetch


def follow_links(fetch: Fetch, category_id: str) -> Iterator[tuple[int, dt.datetime, str]]:
    """(page_no, fetched_at, body) of a category's pages, each asked for once.

    The chain ends at page 1's totalPages, at a page without a link, or at one that isn't JSON.  Where page 1
    names no number, it ends at the latest with a link that was followed before.
    """
    link, page_no, total, seen = None, 1, None, set()
    while True:
        reply = fetch(category_id, page_no, link)
        body, fetched_at = reply if isinstance(reply, tuple) else (reply, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        yield page_no, fetched_at, body
        try:
            page = json.loads(body)
        except (TypeError, ValueError):
            return
        if not isinstance(page, dict):
            return
        if page_no == 1 and isinstance(page.get("totalPages"), (int, float)):
            total = page["totalPages"]
        link = page.get("nextPage")
        if not isinstance(link, str) or (total is not None and page_no + 1 > total) or (total is None and link in seen):
            return
        seen.add(link)
        link = _KEY_PARAMETER.sub("", link)
        page_no += 1


class Categories(InputPartition):
    """The categories of one task."""


def product_pages(categories: list[str], fetch: Fetch, run_id: int, tasks: int, pause: float = 0.0) -> type[DataSource]:
    """A data source that asks for the pages of ``categories``; its tasks wait ``pause`` seconds after each category."""

    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [Categories(categories[k::tasks]) for k in range(min(tasks, len(categories)))] or [Categories([])]

        def read(self, partition: InputPartition):
            for category_id in partition.value:
                for page_no, fetched_at, body in follow_links(fetch, category_id):
                    yield run_id, category_id, page_no, fetched_at, redact_api_key(body) if body else body
                time.sleep(pause)

    class ProductPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "product_pages"

        def schema(self) -> str:
            return LANDED_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    return ProductPages


def fetch_category_pages(categories: DataFrame, fetch: Fetch, run_id: int, tasks: int | None = None, pause: float = 0.0) -> DataFrame:
    """One row per fetched reply: run_id, category_id, page_no, fetched_at, body.

    Each category of ``categories`` (category_id; repeated and null ones don't matter) is asked for once, by at most
    ``tasks`` tasks at a time.  A listing is followed to its end, however long.
    """
    spark = categories.sparkSession
    wanted = sorted(r.category_id for r in categories.select("category_id").where(F.col("category_id").isNotNull()).distinct().collect())
    spark.dataSource.register(product_pages(wanted, fetch, run_id, tasks or spark.sparkContext.defaultParallelism, pause))
    return spark.read.format("product_pages").load()


def land_pages(categories: DataFrame, fetch: Fetch, run_id: int, landing_dir: str, tasks: int | None = None, pause: float = 0.0) -> DataFrame:
    """The run's replies as stored under ``landing_dir``, in the columns of item_pages; fetched only if none have landed yet."""
    spark: SparkSession = categories.sparkSession
    folder = os.path.join(landing_dir, f"run={run_id}")
    if not sinks.list_versions(spark, folder):
        pages = fetch_category_pages(categories, fetch, run_id, tasks, pause)
        landed_at = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
        sinks.write_version(pages.select("run_id", "category_id", "page_no", "fetched_at", F.greatest("fetched_at", landed_at).alias("landed_at"), "body"), folder)
    return sinks.read_latest(spark, folder, ITEM_PAGES)
