"""Reading the capacity feed's paged JSON API with a Spark Python data source.

``spark.read.format("capacity_feed")`` asks the first page how many
records the feed holds and plans all pages up to that total, ``pages_per_task``
to an input partition, so they are fetched in parallel on executors. Every HTTP attempt becomes one row
shaped like the stored responses table (``request_id, run_id, requested_at,
page_offset, page_limit, http_status, body``); failed attempts (429, 5xx,
timeouts, bodies that are cut off or hold no records list) are retried with a pause and kept as rows, so the paging checks and
loads in ``sources.feed`` apply unchanged.

Options: ``url`` (required), ``page_size`` (default 100), ``pages_per_task``
(default 10), ``offset`` (default 0), ``sort`` (a stable sort key, e.g.
``Month``), ``run_id`` (default: seconds since the epoch at planning
time), ``timeout`` (seconds, default 30), ``max_attempts`` (default 3) and
``retry_pause`` (seconds, default 2).

``spark.readStream.format("capacity_feed")`` follows the feed instead: its offset is the number of records fetched so far, kept in the
stream's checkpoint. Each micro-batch fetches the records published since, ``page_size`` to a page, so a restarted stream goes on
where it stopped. A page that fails ``max_attempts`` times stops the stream, which fetches it again when restarted. ``run_id``
names the stream's pages (default 0) and ``sort`` should put new records last.

A ``file://`` URL names a folder of saved pages, one ``<offset>.json`` file per
page; a missing file answers 404. This replays stored fetches without network.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from gridstock.functions.json_records import decode_body

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_FIELDS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("run_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("page_offset", LongType()),
        StructField("page_limit", LongType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

RETRY_STATUSES = {429, 500, 502, 503, 504}
# Attempts per page are numbered inside a request-id block of this size.
ATTEMPT_BLOCK = 16
# Request ids are run id, page and attempt in one bigint: 31 bits for the run, 32 for the rest.
PAGE_IDS = 1 << 32
MAX_RUN_ID = 1 << 31


class PagePartition(InputPartition):
    def __init__(self, pages: range):
        super().__init__(pages.start)
        self.pages = pages


def fetch_page(url: str, offset: int, limit: int, sort: str | None, timeout: float) -> tuple[int, str | None]:
    """One GET of a page: (status, body). Network errors give status 0 and no body; a response cut off in transit, what arrived of it."""
    parsed = urllib.parse.urlparse(url)
    if parsed.scheme == "file":
        path = os.path.join(urllib.request.url2pathname(parsed.path), f"{offset}.json")
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()
    params = {"limit": limit, "offset": offset}
    if sort:
        params["sort"] = sort
    sep = "&" if parsed.query else "?"
    full = f"{url}{sep}{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, _received(resp).decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, _received(err).decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return 0, None


def _received(response) -> bytes:
    try:
        return response.read()
    except http.client.IncompleteRead as cut:
        return cut.partial


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 100))
        self.pages_per_task = int(options.get("pages_per_task", 10))
        self.start = int(options.get("offset", 0))
        self.sort = options.get("sort")
        self.run_id = int(options.get("run_id", int(time.time())))
        self.timeout = float(options.get("timeout", 30))
        self.max_attempts = int(options.get("max_attempts", 3))
        self.retry_pause = float(options.get("retry_pause", 2))
        if self.page_size <= 0 or self.pages_per_task <= 0:
            raise ValueError("page_size and pages_per_task must be positive")
        if not 0 <= self.run_id < MAX_RUN_ID:
            raise ValueError(f"run_id must lie between 0 and {MAX_RUN_ID - 1}")

    def reported_total(self) -> int:
        """Number of records the feed reports on its first page, fetched again while it can't be read there; 0 if the page is refused."""
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.retry_pause * attempt)
            status, body = fetch_page(self.url, self.start, self.page_size, self.sort, self.timeout)
            if status == 200:
                try:
                    return int(float(json.loads(body)["total"]))
                except (ValueError, KeyError, TypeError):
                    continue
            if status not in RETRY_STATUSES and status != 0:
                return 0
        raise RuntimeError(f"the page at offset {self.start} of {self.url} gives no record total (last status {status})")

    def partitions(self):
        # The first page is always planned, so that its refusal is recorded too.
        pages = max(1, -(-(self.reported_total() - self.start) // self.page_size))
        return [PagePartition(range(p, min(p + self.pages_per_task, pages))) for p in range(0, pages, self.pages_per_task)]

    def read(self, partition: PagePartition):
        for page_no in partition.pages:
            yield from self.read_page(page_no)

    def read_page(self, page_no: int):
        yield from self.attempts(self.start + page_no * self.page_size, self.page_size, page_no)

    def attempts(self, offset: int, limit: int, page_no: int):
        """Fetch one page until it is whole or refused; every attempt is a row."""
        base_id = self.run_id * PAGE_IDS + page_no * ATTEMPT_BLOCK
        for attempt in range(self.max_attempts):
            requested_at = dt.datetime.now(dt.timezone.utc)
            status, body = fetch_page(self.url, offset, limit, self.sort, self.timeout)
            yield (base_id + attempt, self.run_id, requested_at, offset, limit, status, body)
            if status not in RETRY_STATUSES and status != 0 and not (status == 200 and decode_body(body)[2] is None):
                return
            if attempt + 1 < self.max_attempts:
                time.sleep(self.retry_pause * (attempt + 1))


class PagedFeedStreamReader(DataSourceStreamReader):
    """The feed's records from where the stream stopped up to the total it reports now."""

    def __init__(self, options: dict):
        self.feed = PagedFeedReader({"run_id": "0"} | dict(options))

    def initialOffset(self) -> dict:
        return {"records": self.feed.start}

    def latestOffset(self) -> dict:
        return {"records": max(self.feed.start, self.feed.reported_total())}

    def partitions(self, start: dict, end: dict):
        first, last, size = start["records"], end["records"], self.feed.page_size
        if last < first:
            raise RuntimeError(f"the feed reports {last} records, but {first} were fetched before; it no longer holds the same records")
        step = size * self.feed.pages_per_task
        return [PagePartition(range(at, min(at + step, last))) for at in range(first, last, step)]

    def read(self, partition: PagePartition):
        records, size = partition.pages, self.feed.page_size
        for offset in range(records.start, records.stop, size):
            rows = list(self.feed.attempts(offset, min(size, records.stop - offset), offset))
            if rows[-1][5] != 200 or decode_body(rows[-1][6])[2] is None:
                raise RuntimeError(f"the page at offset {offset} failed {len(rows)} times (last status {rows[-1][5]})")
            yield from rows


class PagedFeedSource(DataSource):
    """``capacity_feed``: the paged capacity API as a source of raw responses, in batches or as a stream."""

    @classmethod
    def name(cls) -> str:
        return "capacity_feed"

    def schema(self):
        return RESPONSE_FIELDS

    def reader(self, schema):
        return PagedFeedReader(self.options)

    def streamReader(self, schema):
        return PagedFeedStreamReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("capacity_feed")`` available in this session."""
    spark.dataSource.register(PagedFeedSource)


def read_paged_api(spark, url: str, page_size: int = 100, offset: int = 0, sort: str | None = None, **options):
    """Fetch every page of the feed as raw response rows (one per HTTP attempt)."""
    register(spark)
    reader = spark.read.format("capacity_feed").option("url", url).option("page_size", page_size)
    reader = reader.option("offset", offset)
    if sort:
        reader = reader.option("sort", sort)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
