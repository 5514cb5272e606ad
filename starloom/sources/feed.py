"""Date-ranged feed source read by executors in parallel slices.

The feed answers a request for ``start_date``..``end_date`` (both inclusive)
with a JSON array of records. Instead of one blocking call on the driver,
the range is cut into disjoint date slices; each slice is one input partition
of a Python data source, fetched by an executor. A fetch error fails the task
and so the read. The fetch function is named by an option as
``module:function``, so production reads call the HTTP service while tests
and replays read an archive.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starloom.sources.tables import SOURCES

FEED_FORMAT = "starloom_feed"


class FeedError(RuntimeError):
    """The feed answered with an error status."""


def date_slices(start: dt.date, end: dt.date, days: int) -> list[tuple[dt.date, dt.date]]:
    """Disjoint inclusive slices covering [start, end]."""
    out, cur = [], start
    while cur <= end:
        stop = min(cur + dt.timedelta(days=days - 1), end)
        out.append((cur, stop))
        cur = stop + dt.timedelta(days=1)
    return out


def http_fetch(start: str, end: str, url: str, timeout: str = "60", **_) -> list[dict]:
    """GET ``url?start_date=..&end_date=..``; a 4xx/5xx status raises."""
    q = urllib.parse.urlencode({"start_date": start, "end_date": end})
    sep = "&" if "?" in url else "?"
    try:
        with urllib.request.urlopen(f"{url}{sep}{q}", timeout=float(timeout)) as resp:
            return json.loads(resp.read().decode("utf-8"))
    except urllib.error.HTTPError as exc:
        raise FeedError(f"feed returned status {exc.code} for {start}..{end}") from exc


def archive_fetch(start: str, end: str, archive: str, date_field: str = "milestone_at", **_) -> list[dict]:
    """Answer a slice from a Parquet archive of feed records, as the service would.

    Records whose ``date_field`` is not a valid 'yyyy-MM-dd' date are never
    returned, like the service's own date filter.
    """
    import pyarrow.parquet as pq

    table = pq.read_table(
        archive, filters=[(date_field, ">=", start), (date_field, "<=", end + "￿")]
    )
    out = []
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    for rec in table.to_pylist():
        d = _parse_day(rec.get(date_field))
        if d is not None and lo <= d <= hi:
            out.append(rec)
    return out


def _parse_day(text):
    if not isinstance(text, str) or len(text) < 10:
        return None
    head, rest = text[:10], text[10:]
    if rest and rest[0] not in " T":
        return None
    if not (head[4] == "-" and head[7] == "-" and (head[:4] + head[5:7] + head[8:10]).isdigit()):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def _resolve(path: str):
    module, _, fn = path.partition(":")
    return getattr(importlib.import_module(module), fn)


class _Slice(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start = start
        self.end = end


class _FeedReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.options = dict(options)
        self.schema = schema

    def partitions(self):
        start = dt.date.fromisoformat(self.options["start_date"])
        end = dt.date.fromisoformat(self.options["end_date"])
        days = int(self.options.get("slice_days", "1"))
        skip = set(filter(None, self.options.get("skip_slices", "").split(",")))
        return [
            _Slice(a.isoformat(), b.isoformat())
            for a, b in date_slices(start, end, days)
            if a.isoformat() not in skip
        ]

    def read(self, partition):
        fetch = _resolve(self.options.get("fetcher", "starloom.sources.feed:http_fetch"))
        extra = {k: v for k, v in self.options.items() if k not in ("start_date", "end_date", "fetcher")}
        records = fetch(partition.start, partition.end, **extra)
        names = [f.name for f in self.schema.fields]
        for rec in records:
            yield tuple(_coerce(rec.get(n), f.dataType.typeName()) for n, f in zip(names, self.schema.fields))


def _coerce(v, type_name):
    if v is None:
        return None
    if type_name in ("long", "integer"):
        return int(v)
    return v if isinstance(v, str) else str(v)


class FeedDataSource(DataSource):
    """``spark.read.format('starloom_feed')`` with options start_date, end_date, slice_days and fetcher."""

    @classmethod
    def name(cls):
        return FEED_FORMAT

    def schema(self):
        return SOURCES["milestones"].schema

    def reader(self, schema):
        return _FeedReader(self.options, schema)


def read_feed(
    spark: SparkSession,
    start: str,
    end: str,
    slice_days: int = 31,
    fetcher: str = "starloom.sources.feed:http_fetch",
    skip_slices: list[str] | None = None,
    **options,
) -> DataFrame:
    """Feed records for [start, end] with the declared schema, one input partition per slice."""
    spark.dataSource.register(FeedDataSource)
    reader = (
        spark.read.format(FEED_FORMAT)
        .option("start_date", start)
        .option("end_date", end)
        .option("slice_days", str(slice_days))
        .option("fetcher", fetcher)
        .option("skip_slices", ",".join(skip_slices or []))
    )
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
