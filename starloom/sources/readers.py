"""Readers for the three kinds of source: database tables, CSV exports and files of the same tables.

Every reader applies the declared schema of ``starloom.sources.tables`` so a
source is never typed by inference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date_text
from starloom.sources.tables import FEED_END, FEED_START, SOURCES

# CSV options that keep text exactly: '' stays '' (written as a quoted ""), NULL stays
# NULL (written as nothing), outer spaces are kept, quotes double, values may span lines.
# On reading, an unquoted empty field is NULL; the NUL sentinel keeps a quoted "" from
# being taken for NULL.
CSV_EXACT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": None,
    "emptyValue": '""',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _csv_options(for_write: bool) -> dict:
    opts = {k: v for k, v in CSV_EXACT_OPTIONS.items() if v is not None}
    if for_write:
        opts.pop("multiLine")
        opts.pop("mode")
        opts["quoteAll"] = "false"
    else:
        opts["emptyValue"] = ""
        opts["nullValue"] = "\u0000"
    return opts


def read_table_files(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a source table stored as ``<source_dir>/<name>.<fmt>`` with its declared schema."""
    spec = SOURCES[name]
    return spark.read.schema(spec.schema).format(fmt).load(f"{source_dir.rstrip('/')}/{name}.{fmt}")


def split_points(table: DataFrame, column: str, ranges: int) -> list[int]:
    """Up to ``ranges - 1`` keys that cut a table into ranges of about equal size.

    They come from approximate quantiles of an integer column, so gaps and outliers leave no range empty. Nulls are
    not counted. A table that is not at hand can be cut by the keys of its last extract: any points give every row once.
    """
    found = table.stat.approxQuantile(column, [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    return sorted({int(x) for x in found})


def key_ranges(column: str, points: list[int]) -> list[str]:
    """Conditions that each row of a table meets exactly one of. The first range takes null keys, and the outer ones are open."""
    points = sorted(set(points))
    if not points:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(points, points[1:])]
    return [f"{column} < {points[0]} OR {column} IS NULL", *inner, f"{column} >= {points[-1]}"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    ranges: list[str] | None = None,
    fetch_size: int = 10000,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole database table with its declared schema, one task and query for each of ``ranges`` (see ``key_ranges``).

    Columns are cast to the declared types (the database may report wider ones).
    """
    options = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(url, name, predicates=ranges or ["1 = 1"], properties=options)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCES[name].schema.fields])


def read_file_ranges(spark: SparkSession, source_dir: str, name: str, ranges: list[str]) -> DataFrame:
    """Read a table's file export as :func:`read_jdbc` reads the table: each range by a scan of its own.

    The conditions reach the scans, which skip the parts of a file that hold no key of their range; exports sorted by key
    are so read once.
    """
    table = read_table_files(spark, source_dir, name)
    return reduce(DataFrame.unionByName, [table.where(r) for r in ranges])


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export with a header and the declared all-text schema, keeping values exactly."""
    spec = SOURCES[name]
    return spark.read.schema(spec.schema).options(**_csv_options(False)).csv(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as a CSV export that :func:`read_csv_export` reads back exactly."""
    df.write.mode("errorifexists").options(**_csv_options(True)).csv(path)


def feed_range(df: DataFrame, start: str = FEED_START, end: str = FEED_END, column: str = "milestone_at") -> DataFrame:
    """Rows of a date-ranged feed whose ``column`` reads as a date in [start, end]."""
    d = parse_date_text(column)
    return df.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def read_sources_from_files(spark: SparkSession, source_dir: str, names=None, feed_limited: bool = True) -> dict[str, DataFrame]:
    """All (or the named) sources from a folder of table files; the feed limited to its staged range."""
    out = {}
    for name in names or list(SOURCES):
        df = read_table_files(spark, source_dir, name)
        if name == "milestones" and feed_limited:
            df = feed_range(df)
        out[name] = df
    return out
