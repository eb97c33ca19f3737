"""Fetching ERP endpoints as captures, with a Spark Python data source.

URLs are fetched on the executors with a timeout, a few in each input
partition, so many endpoints are fetched in parallel and no response body
passes through the driver.  Every fetch becomes one capture row with the shape of the
stored captures (``fetch_id, endpoint, fetched_at, http_status, body``);
HTTP error statuses are captured with their body rather than raised, so the
capture reports can count them.  A connection that cannot be made at all
fails the job unless ``on_connection_error`` is ``"capture"``, in which
case it is recorded with status 0 and the error text as body.

On a cluster the package must be importable on the executors (install it,
or ship it with ``spark.sparkContext.addPyFile``).
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

CAPTURE_DDL = "fetch_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string"


class _UrlPartition(InputPartition):
    def __init__(self, first_id: int, urls: list[str], tokens: list[str | None]):
        super().__init__(first_id)
        self.first_id = first_id
        self.urls = urls
        self.tokens = tokens


class _CaptureReader(DataSourceReader):
    def __init__(self, options):
        self.urls = json.loads(options["urls"])
        self.tokens = json.loads(options.get("tokens", "null")) or [None] * len(self.urls)
        self.first_id = int(options.get("first_fetch_id", "1"))
        self.timeout = float(options.get("timeout_seconds", "30"))
        self.on_connection_error = options.get("on_connection_error", "fail")
        self.per_task = int(options.get("urls_per_task", "1"))

    def partitions(self):
        # Without URLs one partition with none of them is read.
        starts = range(0, max(1, len(self.urls)), self.per_task)
        return [_UrlPartition(self.first_id + i, self.urls[i : i + self.per_task], self.tokens[i : i + self.per_task]) for i in starts]

    def read(self, partition):
        for fetch_id, (url, token) in enumerate(zip(partition.urls, partition.tokens, strict=True), partition.first_id):
            yield self.fetch(fetch_id, url, token)

    def fetch(self, fetch_id: int, url: str, token: str | None = None) -> tuple:
        import urllib.error
        import urllib.request

        fetched_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        request = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"} if token else {})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                status = response.getcode() or 200
                body = response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as error:
            status, body = error.code, error.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError) as error:
            if self.on_connection_error != "capture":
                raise
            status, body = 0, str(error)
        return fetch_id, url, fetched_at, status, body


class ErpCaptureSource(DataSource):
    """``spark.read.format("erp_capture").option("urls", json_list).load()``."""

    @classmethod
    def name(cls):
        return "erp_capture"

    def schema(self):
        return CAPTURE_DDL

    def reader(self, schema):
        return _CaptureReader(self.options)


def fetch_captures(
    spark: SparkSession,
    urls: list[str],
    first_fetch_id: int = 1,
    timeout_seconds: float = 30.0,
    on_connection_error: str = "fail",
    urls_per_task: int = 1,
    tokens: list[str | None] | None = None,
) -> DataFrame:
    """Fetch every URL in parallel on the executors, as capture rows; each use of the result fetches again.

    ``fetch_id`` counts up from ``first_fetch_id`` in the order of ``urls``.  ``tokens``, one per
    URL, are sent as bearer tokens; a NULL one is not.
    """
    spark.dataSource.register(ErpCaptureSource)
    return (
        spark.read.format("erp_capture")
        .option("urls", json.dumps(list(urls)))
        .option("tokens", json.dumps(tokens))
        .option("first_fetch_id", str(first_fetch_id))
        .option("timeout_seconds", str(timeout_seconds))
        .option("on_connection_error", on_connection_error)
        .option("urls_per_task", str(urls_per_task))
        .load()
    )
