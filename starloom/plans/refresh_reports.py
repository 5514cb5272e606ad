"""Reports on what a refresh did with the rows of its sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.operators.lookups import require_calendar
from starloom.plans.quality import SCORECARD_RULES
from starloom.plans.refresh import WarehouseStore, file_sources, staging_refresh, warehouse_refresh
from starloom.session import new_work_dir
from starloom.sources.local import rows_frame
from starloom.sources.tables import LOAD_ORDER

COMPANY, PERSON, FUND = ("dim_company", "nk_company_id"), ("dim_people", "nk_people_id"), ("dim_funds", "nk_fund_id")

# Warehouse table: the source of its rows, and the dimension that each of these source columns must be found in.
ROW_SOURCES = {
    "dim_company": ("company", {}),
    "dim_people": ("people", {}),
    "dim_funds": ("funds", {}),
    "bridge_company_people": ("relationships", {"relationship_object_id": COMPANY, "person_object_id": PERSON}),
    "fct_investments": ("investments", {"funded_object_id": COMPANY, "investor_object_id": FUND}),
    "fct_ipos": ("ipos", {"object_id": COMPANY}),
    "fct_acquisition": ("acquisition", {"acquiring_object_id": COMPANY, "acquired_object_id": COMPANY}),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def quarantine_report(store: WarehouseStore) -> DataFrame:
    """Quarantined rows per source and broken rule, zeros included; a row counts under every rule it breaks."""
    broken = _union([store.read("quarantine", n).select("table_name", F.explode(F.split("rules", ",")).alias("rule")) for n in LOAD_ORDER])
    counts = broken.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n"))
    every = rows_frame(store.spark, [(n, r) for n in LOAD_ORDER for r in SCORECARD_RULES], "table_name string, rule string")
    return every.join(counts, ["table_name", "rule"], "left").select("table_name", "rule", F.coalesce("n", F.lit(0)).cast("long").alias("quarantined_rows"))


def deals_by_day(store: WarehouseStore) -> DataFrame:
    """The published calendar with the investments, offerings and acquisitions dated to each day."""
    def per_day(table: str, date: str, name: str, count) -> DataFrame:
        return store.read("warehouse", table).where(F.col(date).isNotNull()).groupBy(F.col(date).alias("date_id")).agg(count.alias(name))

    days = store.read("warehouse", "dim_date")
    deals = [
        per_day("fct_investments", "funded_at", "investments", F.count_distinct("dd_investment_id")),
        per_day("fct_ipos", "public_at", "ipos", F.count(F.lit(1))),
        per_day("fct_acquisition", "acquired_at", "acquisitions", F.count(F.lit(1))),
    ]
    joined = reduce(lambda left, right: left.join(right, "date_id", "left"), deals, days)
    return joined.fillna(0, ["investments", "ipos", "acquisitions"])


def reconciliation(store: WarehouseStore, staged: DataFrame, built: DataFrame) -> DataFrame:
    """What became of every source row, per warehouse table.

    ``staged`` and ``built`` are the row counts that the two refreshes return.
    A staged row is published if all the dimension rows that it names exist
    and, for roles, both its dates are in the calendar.
    """
    parts = []
    for table, (source, lookups) in ROW_SOURCES.items():
        rows = store.read("staging", source)
        for column, (dimension, key) in lookups.items():
            known = store.read("warehouse", dimension).select(F.col(key).alias("_key"))
            rows = rows.join(known, F.col(column) == F.col("_key"), "left_semi")
        if table == "bridge_company_people":
            dates = rows.select(date_key("start_at", "string").alias("start"), date_key("end_at", "string").alias("end"))
            rows = require_calendar(dates, store.read("warehouse", "dim_date"), ["start", "end"])
        parts.append(rows.agg(F.count(F.lit(1)).alias("published_rows")).select(
            F.lit(table).alias("table_name"), F.lit(source).alias("source_name"), "published_rows"))
    return _union(parts).join(staged.withColumnRenamed("table_name", "source_name"), "source_name").join(built, "table_name").select(
        "table_name", "source_name", "source_rows", "repeat_rows", "quarantined_rows",
        (F.col("staged_rows") - F.col("published_rows")).alias("unmatched_rows"), "published_rows", F.col("row_count").alias("warehouse_rows"))


def staging_quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the sources, then count the quarantined rows per source and broken rule."""
    store = WarehouseStore(spark, new_work_dir(spark, "quarantine-report"))
    staging_refresh(spark, file_sources(source_dir), store)
    return quarantine_report(store)


def warehouse_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, then count the deals of every day of its calendar."""
    store = WarehouseStore(spark, new_work_dir(spark, "calendar"))
    staging_refresh(spark, file_sources(source_dir), store)
    warehouse_refresh(spark, store)
    return deals_by_day(store)


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, then account for every source row: repeated, quarantined, unmatched or published."""
    store = WarehouseStore(spark, new_work_dir(spark, "reconciliation"))
    staged = staging_refresh(spark, file_sources(source_dir), store)
    return reconciliation(store, staged, warehouse_refresh(spark, store))
