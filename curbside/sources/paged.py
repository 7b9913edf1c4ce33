"""Paged reading of an open-data API as a Spark data source.

The portal serves a dataset in pages: ``$limit``/``$offset`` over a stable
``$order``, until a page comes back empty. A page may hold fewer rows than asked
for, so a reader goes on from the rows it has received. Spark must know its
partitions before reading, so the planner first asks how many rows there are: each
of ``n`` tasks reads an equal, contiguous range of them in whole pages, and the last
reads on to the end of the feed, which may have grown meanwhile. The portal rejects
many parallel calls, so ``n`` is small and configurable. The row filter (``where``)
is applied by the portal, so rows outside the cutoff never travel.

The page fetcher is pluggable:

* ``HttpPageFetcher`` calls the portal's JSON endpoint;
* ``ParquetPageFetcher`` serves pages from a saved copy of a feed (Parquet),
  ordered and filtered the same way, to replay an ingest without the network.

Register with ``spark.dataSource.register(PagedApiDataSource)`` and read with
``spark.read.format("paged_api").schema(schema).options(...).load()``.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

DEFAULT_PAGE_SIZE = 20_000

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?\Z")


def parse_floating_timestamp(text: str | None) -> _dt.datetime | None:
    """An ISO date with an optional time as a naive datetime; None when unreadable."""
    if text is None:
        return None
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micro = int((frac or "0")[:6].ljust(6, "0"))
        return _dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    except ValueError:
        return None


@dataclass(frozen=True)
class Cutoff:
    """Keep rows whose ``column``, read as a floating timestamp, is at or after ``value``."""

    column: str
    value: str

    def soql(self) -> str:
        return f"{self.column} >= '{self.value}'"

    def keeps(self, text: str | None) -> bool:
        ts = parse_floating_timestamp(text)
        bound = parse_floating_timestamp(self.value)
        return ts is not None and bound is not None and ts >= bound


class HttpPageFetcher:
    """Fetch one page of a dataset from the portal's JSON endpoint (token auth, timeout)."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.token = options.get("app_token")
        self.timeout = float(options.get("timeout", "120"))

    def request(self, offset: int, limit: int, order: str, cutoff: Cutoff | None):
        """The HTTP request for one page: limit, offset, a stable order and the cutoff filter."""
        return self._request({"$select": ":id,*", "$limit": str(limit), "$offset": str(offset), "$order": order}, cutoff)

    def count_request(self, cutoff: Cutoff | None):
        return self._request({"$select": "count(*) AS rows"}, cutoff)

    def _request(self, params: dict[str, str], cutoff: Cutoff | None):
        import urllib.parse
        import urllib.request

        if cutoff is not None:
            params["$where"] = cutoff.soql()
        req = urllib.request.Request(f"{self.url}?{urllib.parse.urlencode(params)}")
        if self.token:
            req.add_header("X-App-Token", self.token)
        return req

    def _body(self, request) -> bytes:
        import urllib.request

        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.read()

    def fetch(self, offset: int, limit: int, order: str, cutoff: Cutoff | None) -> list[dict]:
        return self.records(self._body(self.request(offset, limit, order, cutoff)))

    def count(self, cutoff: Cutoff | None) -> int:
        """Rows of the dataset that the cutoff keeps."""
        return self.row_count(self._body(self.count_request(cutoff)))

    @staticmethod
    def row_count(body: bytes) -> int:
        return int(json.loads(body)[0]["rows"])

    @staticmethod
    def records(body: bytes) -> list[dict]:
        """A page's records, with the portal's own row id as ``row_id``."""
        return [{"row_id": record.pop(":id", None), **record} for record in json.loads(body.decode("utf-8"))]


class ParquetPageFetcher:
    """Serve pages from a saved Parquet copy of a feed, as the portal would serve them.

    The copy must be saved in the feed's order. It is read forward, a batch of rows at a time, so a
    task never holds more than a page and a batch.
    """

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self._rows: Iterator[dict] = iter(())
        self._at: int | None = None  # number of the row that comes next

    @staticmethod
    def _kept(batch, cutoff: Cutoff):
        """For each row of ``batch`` whether the cutoff keeps it; a date that repeats is read once."""
        import pyarrow as pa

        dates = batch.column(cutoff.column).dictionary_encode()
        keeps = pa.array([cutoff.keeps(text) for text in dates.dictionary.to_pylist()], pa.bool_())
        return keeps.take(dates.indices).fill_null(False)

    def _read(self, cutoff: Cutoff | None, skipped: int) -> Iterator[dict]:
        """The kept rows after the first ``skipped`` ones, which are counted but not converted."""
        import pyarrow.dataset as ds

        for batch in ds.dataset(self.path).to_batches(batch_size=DEFAULT_PAGE_SIZE, batch_readahead=1, fragment_readahead=1):
            rows = batch if cutoff is None else batch.filter(self._kept(batch, cutoff))
            yield from rows.slice(min(skipped, rows.num_rows)).to_pylist()
            skipped -= min(skipped, rows.num_rows)

    def count(self, cutoff: Cutoff | None) -> int:
        import pyarrow.dataset as ds

        saved = ds.dataset(self.path)
        if cutoff is None:
            return saved.count_rows()
        batches = saved.to_batches(columns=[cutoff.column], batch_readahead=1, fragment_readahead=1)
        return sum(self._kept(batch, cutoff).true_count for batch in batches)

    def fetch(self, offset: int, limit: int, order: str, cutoff: Cutoff | None) -> list[dict]:
        if self._at is None or offset < self._at:
            self._rows, self._at = self._read(cutoff, offset), offset
        page = list(islice(self._rows, offset - self._at, offset - self._at + limit))
        self._at = offset + len(page)
        return page


FETCHERS = {"http": HttpPageFetcher, "parquet": ParquetPageFetcher}


def make_fetcher(options: dict[str, str]):
    kind = options.get("fetcher", "http")
    if kind in FETCHERS:
        return FETCHERS[kind](options)
    module, _, name = kind.rpartition(".")
    return getattr(importlib.import_module(module), name)(options)


class RowRange(InputPartition):
    """The rows from ``start`` up to ``end`` (None: to the end of the feed)."""

    def __init__(self, start: int, end: int | None):
        super().__init__(start)
        self.start = start
        self.end = end


def _cell(value, field_type):
    """A record value in the shape of its Spark field.

    Objects become structs when the schema says so, else JSON text.
    """
    if value is None:
        return None
    kind = field_type.typeName()
    if kind == "struct" and isinstance(value, dict):
        return tuple(_cell(value.get(f.name), f.dataType) for f in field_type.fields)
    if kind == "array" and isinstance(value, list):
        return [_cell(v, field_type.elementType) for v in value]
    if kind == "string" and isinstance(value, (dict, list)):
        return json.dumps(value)
    return value


class PagedApiReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema = schema
        self.options = dict(options)
        self.page_size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        self.partitions_n = max(1, int(self.options.get("partitions", "1")))
        self.order = self.options.get("order", ":id")
        col, val = self.options.get("cutoff_column"), self.options.get("cutoff")
        self.cutoff = Cutoff(col, val) if col and val else None

    def partitions(self):
        pages = -(-make_fetcher(self.options).count(self.cutoff) // self.page_size)
        tasks = max(1, min(self.partitions_n, pages))
        starts = [i * pages // tasks * self.page_size for i in range(tasks)]
        return [RowRange(start, end) for start, end in zip(starts, [*starts[1:], None])]

    def read(self, partition: RowRange) -> Iterator[tuple]:
        fetcher = make_fetcher(self.options)
        fields = self.schema.fields
        offset = partition.start
        while partition.end is None or offset < partition.end:
            limit = self.page_size if partition.end is None else min(self.page_size, partition.end - offset)
            records = fetcher.fetch(offset, limit, self.order, self.cutoff)
            if not records:
                return
            for rec in records:
                yield tuple(_cell(rec.get(f.name), f.dataType) for f in fields)
            offset += len(records)


class PagedApiDataSource(DataSource):
    """``format("paged_api")``: a dataset read page by page (see the module docstring)."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self):
        raise ValueError("paged_api needs an explicit schema: .schema(...)")

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedApiReader(schema, self.options)
