"""History of the company dimension: every version of an office, with the days on which it was valid.

Each load of the company source is compared with the latest versions. An office
that is new or has changed gets a version from the load's date on, which closes
the one before. Only the buckets of such offices are written anew. Funding
rounds then find the version that was valid on their own date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.refresh import WarehouseStore
from starloom.plans.warehouse import company_attributes
from starloom.session import checkpoint_root

ATTRIBUTES = ["nk_company_id", "entity_type", "full_address", "region", "city", "country_code"]
HISTORY = "warehouse/dim_company_history"
ROUND_VERSIONS = "warehouse/funding_round_companies"


def with_new_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """``history`` with the versions in ``changes`` added and the ones before them closed."""
    starts = changes.select(F.col("office_id").alias("_office"), F.col("valid_from").alias("_next"))
    ended = F.col("valid_to").isNull() & F.col("_next").isNotNull()
    closed = history.join(starts, F.col("office_id") == F.col("_office"), "left").withColumn("valid_to", F.when(ended, F.col("_next")).otherwise(F.col("valid_to")))
    return closed.select(history.columns).unionByName(changes)


def apply_load(store: WarehouseStore, company: DataFrame, date: dt.date) -> int:
    """Bring the stored history up to a load of the whole company source; returns the number of new versions.

    Loads are applied in the order of their dates; one that is not later than the last version changes nothing. Offices
    that are missing from a load keep their latest version. Of rows that share an office_id, the smallest counts.
    """
    checkpoint_root(store.spark)
    cleaned = company_attributes(company.distinct()).groupBy("office_id").agg(F.min(F.struct(*ATTRIBUTES)).alias("now"))
    current = store.published().get(HISTORY)
    period = [F.lit(date).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to")]
    if current is None:
        current = {"table_name": HISTORY, "path": "", "schema_json": cleaned.select("office_id", "now.*", *period).schema.json()}
    history = store.tables.read_version(current)
    latest = history.where("valid_to IS NULL").select(F.col("office_id").alias("_office"), F.struct(*ATTRIBUTES).alias("before"), F.col("valid_from").alias("_since"))
    compared = cleaned.join(latest, F.col("office_id") == F.col("_office"), "left")
    changed = F.col("_office").isNull() | ~F.col("now").eqNullSafe(F.col("before")) & (F.col("_since") < F.lit(date))
    changes = compared.where(changed).select("office_id", "now.*", *period).checkpoint()
    found = changes.count()
    if found:
        store.tables.publish([store.tables.upsert_version(current, changes, "office_id", with_new_versions)], tag=f"load:{date}")
    return found


def store_round_versions(store: WarehouseStore, rounds: DataFrame) -> DataFrame:
    """Store (funding_round_id, office_id, valid_from): the version of each company office on the round's date.

    A round before the first version belongs to the first one. Undated rounds have none.
    """
    versions = store.tables.read(HISTORY)
    first = versions.groupBy(F.col("office_id").alias("_office")).agg(F.min("valid_from").alias("_first"))
    versions = versions.join(first, F.col("office_id") == F.col("_office"))
    valid = (F.col("funded_at") >= F.col("valid_from")) | (F.col("valid_from") == F.col("_first"))
    valid &= F.col("valid_to").isNull() | (F.col("funded_at") < F.col("valid_to"))
    dated = rounds.select("funding_round_id", "object_id", F.to_date("funded_at").alias("funded_at")).where("funded_at IS NOT NULL")
    found = dated.join(versions, (F.col("object_id") == F.col("nk_company_id")) & valid)
    store.tables.replace(ROUND_VERSIONS, found.select("funding_round_id", "office_id", "valid_from"))
    return store.tables.read(ROUND_VERSIONS)


def company_versions(store: WarehouseStore) -> DataFrame:
    """All versions with the number of rounds that fall into each."""
    counts = store.tables.read(ROUND_VERSIONS).groupBy("office_id", "valid_from").agg(F.count(F.lit(1)).alias("rounds"))
    rows = store.tables.read(HISTORY).join(counts, ["office_id", "valid_from"], "left")
    return rows.select("office_id", *ATTRIBUTES, "valid_from", "valid_to", F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"))
