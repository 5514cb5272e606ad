"""Extraction jobs: database tables, the date-ranged milestone feed and its backfill.

Every extraction appends an audit row ('sources', 'extraction', source, table).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import strict_date
from starloom.plans.analytics import latest_revision
from starloom.plans.refresh import WarehouseStore
from starloom.session import new_work_dir, ship_library
from starloom.sources.audit import AuditLog
from starloom.sources.feed import read_feed
from starloom.sources.readers import key_ranges, read_file_ranges, read_table_files, split_points
from starloom.sources.tables import FEED_END, FEED_START, SOURCES

ARCHIVE_FETCH = "starloom.sources.feed:archive_fetch"


def audited_extract(audit: AuditLog, name: str, read) -> DataFrame:
    """Land the rows of ``read()`` in the work folder under an audit row; a failure at any row raises."""
    spec = SOURCES[name]
    with audit.step("sources", "extraction", spec.source_label, spec.file_name):
        df = read()
        landed = f"{new_work_dir(df.sparkSession, 'extract')}/{name}"
        df.write.parquet(landed)
    audit.flush()
    return df.sparkSession.read.schema(df.schema).parquet(landed)


def source_jdbc_partitioned(spark: SparkSession, source_dir: str, ranges: int = 8) -> DataFrame:
    """The investments database table as stored, extracted in parallel key ranges with its declared schema and an audit row.

    ``readers.read_jdbc`` takes the same ranges; here the table is read from its file export.
    """
    def read() -> DataFrame:
        points = split_points(read_table_files(spark, source_dir, "investments"), "investment_id", ranges)
        return read_file_ranges(spark, source_dir, "investments", key_ranges("investment_id", points))

    audit = AuditLog(spark, new_work_dir(spark, "extract-audit") + "/audit")
    return audited_extract(audit, "investments", read)


def read_feed_archive(spark: SparkSession, source_dir: str, start: str, end: str, slice_days: int,
                      skip_slices=None) -> DataFrame:
    """The milestone feed for [start, end] answered from the archived feed table in ``source_dir``."""
    ship_library(spark)
    return read_feed(spark, start, end, slice_days=slice_days, fetcher=ARCHIVE_FETCH,
                     archive=f"{source_dir.rstrip('/')}/milestones.parquet", skip_slices=skip_slices)


def source_rest_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Milestone feed rows for 2014-01-01..2015-01-01, fetched as parallel monthly slices."""
    audit = AuditLog(spark, new_work_dir(spark, "feed-audit") + "/audit")
    return audited_extract(
        audit, "milestones", lambda: read_feed_archive(spark, source_dir, FEED_START, FEED_END, 31)
    )


def backfill_feed(
    spark: SparkSession,
    store: WarehouseStore,
    fetch_range,
    start: str,
    end: str,
    batch_days: int = 31,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Backfill the feed in one-day slices into staging milestones, resumably.

    ``fetch_range(start, end, skip_slices)`` reads one-day slices. Slices are
    fetched in batches; each batch lands as one committed write that lists
    its days, so a restart skips every day already landed. The staged result
    keeps each milestone's latest revision.
    """
    landing = f"{store.root}/landing/milestones"
    done_days = _landed_days(spark, landing)
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    all_days = [(lo + dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days + 1)]
    todo = [d for d in all_days if d not in done_days]
    batches = [todo[i:i + batch_days] for i in range(0, len(todo), batch_days)]
    for n, batch in enumerate(batches):
        if stop_after_batches is not None and n >= stop_after_batches:
            return None
        skip = [d for d in all_days if d not in batch]
        rows = fetch_range(batch[0], batch[-1], skip).withColumn("_slice", F.substring("milestone_at", 1, 10))
        rows.write.mode("append").partitionBy("_slice").parquet(landing)
        # the batch's days, including empty ones, are recorded once its rows have landed
        spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in batch])).alias("day")) \
            .coalesce(1).write.mode("append").json(f"{landing}_days")
    landed = spark.read.schema(SOURCES["milestones"].schema).parquet(landing) if (done_days or batches) else None
    spec_cols = SOURCES["milestones"].column_names
    if landed is None:
        result = spark.range(0).select(*[F.lit(None).cast("string").alias(c) for c in spec_cols])
    else:
        in_range = landed.where(strict_date("milestone_at").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        result = latest_revision(in_range.distinct(), "milestone_id", "updated_at")
    staged = result.select(
        F.col("milestone_id").cast("int").alias("milestone_id"),
        *[c for c in spec_cols if c != "milestone_id"],
    )
    store.tables.replace("staging/milestones", staged, tag="backfill")
    return store.read("staging", "milestones")


def _landed_days(spark: SparkSession, landing: str) -> set[str]:
    try:
        return {r["day"] for r in spark.read.schema("day string").json(f"{landing}_days").collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise


def milestones_range_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill 2014-01-01..2015-01-01 from the feed in daily slices, stopping once and resuming."""
    store = WarehouseStore(spark, new_work_dir(spark, "backfill"))

    def fetch(a, b, skip):
        return read_feed_archive(spark, source_dir, a, b, 1, skip_slices=skip)

    backfill_feed(spark, store, fetch, FEED_START, FEED_END, stop_after_batches=3)
    return backfill_feed(spark, store, fetch, FEED_START, FEED_END)
