"""Date parsing, integer date keys and the generated calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions._col import as_col

# Text that reads as a date: 'yyyy-MM-dd', optionally followed by a time.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"

CALENDAR_START = dt.date(1900, 1, 1)
CALENDAR_END = dt.date(2100, 12, 31)


def parse_date_text(c) -> Column:
    """Date of a 'yyyy-MM-dd[ time]' string; NULL for anything else or an impossible date."""
    c = as_col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def strict_date(c) -> Column:
    """The date of text that is exactly 'yyyy-MM-dd' and names a real day; null for anything else."""
    c = as_col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def to_date_value(c, dtype: str | None = None) -> Column:
    """Date of a date, timestamp or date-text column (the type decides the rule)."""
    c = as_col(c)
    if dtype == "string":
        return parse_date_text(c)
    return F.to_date(c)


def date_key(c, dtype: str | None = None) -> Column:
    """Integer yyyyMMdd key of a date, timestamp or date-text column; NULL if unreadable."""
    d = to_date_value(c, dtype)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive, keyed by ``date_id`` (yyyyMMdd)."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        (F.weekday("full_date") + 1).alias("iso_weekday"),
        (F.weekday("full_date") >= 5).alias("is_weekend"),
    )
