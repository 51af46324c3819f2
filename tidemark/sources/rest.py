"""A JSON-over-HTTP source: one GET per dataset URL, run on the executors.

Registered as the ``rest_json`` data source. Each URL is one input partition,
so pages are fetched in parallel by the executors and never pass through
the Spark driver. Rows are ``(dataset, url, http_status, body, fetched_at)``; an
HTTP error is landed with its status rather than raised, so one bad page
does not hide the others. A bearer token and a timeout (30 s by default)
are options; there is no paging or retry.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("url", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)


class UrlPartition(InputPartition):
    def __init__(self, dataset: str, url: str):
        super().__init__((dataset, url))
        self.dataset = dataset
        self.url = url


def fetch(url: str, token: str | None, timeout: float) -> tuple[int, str | None]:
    """One GET; returns the HTTP status (200 for a non-HTTP URL such as ``file:``) and the text body."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    if token:
        request.add_header("Authorization", f"Bearer {token}")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return int(status), response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace") if err.fp else None


class RestJsonReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.urls = json.loads(options["urls"])
        self.token = options.get("token") or None
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        pages = lambda urls: [urls] if isinstance(urls, str) else urls
        return [UrlPartition(dataset, url) for dataset, urls in sorted(self.urls.items()) for url in pages(urls)]

    def read(self, partition: UrlPartition):
        status, body = fetch(partition.url, self.token, self.timeout)
        yield (partition.dataset, partition.url, status, body, dt.datetime.now(dt.timezone.utc))


class RestJsonSource(DataSource):
    """``spark.read.format("rest_json").option("urls", json.dumps({dataset: url}))``."""

    @classmethod
    def name(cls) -> str:
        return "rest_json"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return RestJsonReader(self.options)


def register(spark) -> None:
    """Register the source; its classes travel to the Python workers by value, so they need not be installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RestJsonSource)


def read_datasets(spark, urls: dict[str, str | list[str]], token: str | None = None, timeout: float = 30.0):
    """Fetch every URL of every dataset once; the caller lands the result (each action fetches again)."""
    register(spark)
    reader = spark.read.format("rest_json").option("urls", json.dumps(urls)).option("timeout", str(timeout))
    if token:
        reader = reader.option("token", token)
    return reader.load()
