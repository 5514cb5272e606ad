"""Erasing people from every stored layer of a warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.plans.refresh import WarehouseStore
from starloom.sources.local import rows_frame

#: The column that names the person, per source.
PERSON_COLUMN = {"people": "object_id", "relationships": "person_object_id"}


def erase_people(store: WarehouseStore, requests: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rewrite all tables that hold people without those whose ids are in ``requests`` (person_id).

    Returns a report (layer, table_name, rows_before, erased_rows, rows_after)
    and the folders that are still to be deleted. Other rows keep every value,
    surrogate keys included. The new tables are published together, so a run
    that fails leaves the old ones readable. Afterwards the earlier copies go,
    but only those that ``store`` itself has written; copies of other runs are
    the folders returned. Checkpoints in the scratch folder are not part of
    the store.
    """
    tables = store.tables
    requests = requests.where(F.col("person_id").isNotNull()).select("person_id").distinct().checkpoint()
    current = tables.current()

    def stored(name: str) -> DataFrame:
        return tables.read_version(current[name])

    versions, counts = [], []

    def rewrite(name: str, person: Column, erased: DataFrame = requests) -> None:
        """Writes a table without the rows whose ``person`` is ``erased`` (one column of ids); both kinds are counted on the way."""
        (key,), rows, seen = erased.columns, stored(name), Observation(f"erase-{name}")
        flagged = rows.join(erased, person == F.col(key), "left").select(*rows.columns, F.col(key).isNotNull().alias("_erased"))
        flagged = flagged.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if("_erased").alias("erased"))
        versions.append(tables.write_version(name, flagged.where("NOT _erased").drop("_erased")))
        before, gone = seen.get["rows"], seen.get["erased"]
        layer, _, table = name.partition("/")
        counts.append((layer, table, before, gone, before - gone))

    for source, column in PERSON_COLUMN.items():
        rewrite(f"raw/{source}", F.col(column))
        rewrite(f"staging/{source}", F.col(column))
        rewrite(f"quarantine/{source}", F.get_json_object("row_json", f"$.{column}"))
    rewrite("warehouse/dim_people", F.col("nk_people_id"))
    keys = stored("warehouse/dim_people").join(requests, F.col("nk_people_id") == F.col("person_id"), "left_semi")
    rewrite("warehouse/bridge_company_people", F.col("sk_people_id"), keys.select(F.col("sk_people_id").alias("_key")))
    tables.publish(versions, tag="erasure")
    report = rows_frame(store.spark, counts, "layer string, table_name string, rows_before long, erased_rows long, rows_after long")
    return report, tables.drop_earlier_copies([v["table_name"] for v in versions])
