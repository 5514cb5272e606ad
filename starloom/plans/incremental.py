"""Incremental refresh: newly arrived source rows flow into staging and on into the star.

A warehouse table is a join of source rows with dimensions, so new rows of it
come from three places: from new source rows, from old source rows whose
company, person or fund has arrived only now, and, for investments, from a late
round that fills in the attributes of existing facts. Keys say which is which:
a dimension key above the former maximum belongs to this refresh. Old source
rows are looked at only if they name a new dimension row.

Rows are appended as folders of their own, and late rounds rewrite only the
buckets of the facts they change, so a small batch writes little. Everything is
published at once. A full refresh lays all tables out anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import dim_date
from starloom.plans import warehouse as wh
from starloom.plans.refresh import DEPENDENT_TABLES, DIMENSIONS, WarehouseStore, _run_wave
from starloom.session import checkpoint_root, run_time as default_run_time
from starloom.sources.local import rows_frame
from starloom.sources.tables import SOURCES


@dataclass(frozen=True)
class Role:
    """A column of a source that names a dimension row, and the key that the warehouse table gets for it."""

    column: str
    dimension: str
    key: str


#: Per dimension: its source, its surrogate key, its natural key and its builder.
DIMENSION_SOURCES = {
    "dim_company": ("company", "sk_company_id", "nk_company_id", wh.build_dim_company),
    "dim_people": ("people", "sk_people_id", "nk_people_id", wh.build_dim_people),
    "dim_funds": ("funds", "sk_fund_id", "nk_fund_id", wh.build_dim_funds),
}
#: Per dependent table: its source, its surrogate key and the roles of its dimensions.
DEPENDENT_SOURCES = {
    "bridge_company_people": ("relationships", "sk_company_people_id", [
        Role("relationship_object_id", "dim_company", "sk_company_id"), Role("person_object_id", "dim_people", "sk_people_id")]),
    "fct_investments": ("investments", "sk_investment_id", [
        Role("funded_object_id", "dim_company", "sk_company_id"), Role("investor_object_id", "dim_funds", "sk_fund_id")]),
    "fct_ipos": ("ipos", "sk_ipo_id", [Role("object_id", "dim_company", "sk_company_id")]),
    "fct_acquisition": ("acquisition", "sk_acquisition_id", [
        Role("acquiring_object_id", "dim_company", "sk_acquiring_company_id"),
        Role("acquired_object_id", "dim_company", "sk_acquired_company_id")]),
}
#: Sources that a refresh of the star reads.
STAR_SOURCES = ["company", "people", "funds", "funding_rounds", "relationships", "investments", "ipos", "acquisition"]


def not_staged(arrivals: DataFrame, staged: DataFrame, primary_key: tuple[str, ...]) -> DataFrame:
    """Distinct arrivals whose primary key is not staged yet, so that a batch can be applied again."""
    rows = arrivals.select(*staged.columns, F.lit(False).alias("_staged"))
    known = staged.select(*primary_key, F.lit(True).alias("_staged"))
    # dealt by their keys once, for both the repeats and the look-up
    both = rows.unionByName(known, allowMissingColumns=True).repartition(*primary_key).distinct()
    found = F.max("_staged").over(Window.partitionBy(*primary_key))
    return both.withColumn("_staged", found).where(~F.col("_staged")).drop("_staged")


def naming_new(rows: DataFrame, roles: list[Role], new_dims: dict[str, DataFrame]) -> DataFrame:
    """The rows that name a new dimension row in any role."""
    for i, role in enumerate(roles):
        names = new_dims[role.dimension].select(F.col(DIMENSION_SOURCES[role.dimension][2]).alias(f"_name{i}")).distinct()
        rows = rows.join(names, F.col(role.column) == F.col(f"_name{i}"), "left")
    found = F.coalesce(*[F.col(f"_name{i}") for i in range(len(roles))])
    return rows.where(found.isNotNull()).drop(*[f"_name{i}" for i in range(len(roles))])


def late_rounds(facts: DataFrame, investments: DataFrame, rounds: DataFrame) -> DataFrame:
    """(sk_investment_id, dd_investment_id, round attributes) of the facts without a round whose round is among ``rounds``."""
    found = investments.select(F.col("investment_id").cast("long").alias("dd_investment_id"), "funding_round_id").join(rounds, "funding_round_id")
    waiting = facts.where("funded_at IS NULL").select("sk_investment_id", "dd_investment_id")
    return waiting.join(found, "dd_investment_id").select("sk_investment_id", "dd_investment_id", *wh.ROUND_ATTRIBUTES)


def with_rounds(run_time: dt.datetime) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merges late rounds into their facts; other rows stay as they are."""
    def merge(facts: DataFrame, late: DataFrame) -> DataFrame:
        late = late.select(F.col("sk_investment_id").alias("_key"), F.struct(*wh.ROUND_ATTRIBUTES).alias("_late"))
        is_late, now = F.col("_key").isNotNull(), F.lit(run_time).cast("timestamp_ntz")
        values = {c: F.col(f"_late.{c}") for c in wh.ROUND_ATTRIBUTES} | {"updated_at": now}
        return facts.join(late, F.col("sk_investment_id") == F.col("_key"), "left").select(
            *[F.when(is_late, values[c]).otherwise(F.col(c)).alias(c) if c in values else c for c in facts.columns])

    return merge


def incremental_refresh(
    spark: SparkSession, store: WarehouseStore, arrivals: dict[str, DataFrame], run_time: dt.datetime | None = None, threads: int = 4,
) -> DataFrame:
    """Bring staging and the seven warehouse tables up to date with ``arrivals``, valid staged rows per source.

    The tables then hold what a full rebuild over all staged rows gives, but for surrogate keys and row times: existing
    rows keep their keys, new ones continue from the table's maximum. A row whose primary key is staged already counts as
    applied. Sources may be missing from ``arrivals``. If a step fails, it is audited and nothing is published.

    Returns (table_name, existing_rows, changed_rows, added_rows, row_count), one row per warehouse table.
    """
    checkpoint_root(spark)
    run_time = run_time or default_run_time()
    layer, current = store.tables, store.published()
    calendar = dim_date(spark)
    old = {n: layer.read_version(current[f"staging/{n}"]) for n in STAR_SOURCES}
    versions: dict[str, dict] = {}

    def append(name: str, rows: DataFrame) -> tuple[DataFrame, int]:
        """Adds rows to a table of the layer; returns them as written, and how many they are."""
        written = Observation(f"append-{name}")
        version = layer.append_version(current[name], rows.observe(written, F.count(F.lit(1)).alias("rows")))
        if written.get["rows"]:
            versions[name] = version
        return layer.read_version({**version, "parts": None}), written.get["rows"]

    def stage(name: str) -> DataFrame:
        with store.audit.step("staging", "load", SOURCES[name].source_label, name):
            return append(f"staging/{name}", not_staged(arrivals[name], old[name], SOURCES[name].primary_key))[0]

    arrived = [n for n in STAR_SOURCES if n in arrivals]
    new = {n: old[n].limit(0) for n in STAR_SOURCES} | _run_wave(stage, arrived, threads)

    def existing(name: str) -> DataFrame:
        return layer.read_version(current[f"warehouse/{name}"])

    def size(name: str, key: str) -> tuple[int, int]:
        """The number of rows and the greatest key of an existing table."""
        rows, last = existing(name).agg(F.count(F.lit(1)), F.max(key)).first()
        return rows, last or 0

    report: dict[str, tuple] = {}

    def extend_dimension(name: str) -> tuple[int, DataFrame]:
        """The former maximum key and the new rows."""
        source, key, _, build = DIMENSION_SOURCES[name]
        before, last = size(name, key)
        with store.audit.step("warehouse", "transform", "staging", name):
            rows = build(new[source], run_time)
        with store.audit.step("warehouse", "load", "staging_db", name):
            new_rows, added = append(f"warehouse/{name}", rows.withColumn(key, F.col(key) + last))
        report[name] = (name, before, 0, added, before + added)
        return last, new_rows

    extended = _run_wave(extend_dimension, DIMENSIONS, threads)
    last_keys, new_dims = {n: last for n, (last, _) in extended.items()}, {n: rows for n, (_, rows) in extended.items()}
    dims = {n: existing(n).unionByName(new_dims[n]) for n in DIMENSIONS}
    rounds = old["funding_rounds"].unionByName(new["funding_rounds"])

    def build(name: str, rows: DataFrame, part: Column) -> DataFrame:
        if name == "bridge_company_people":
            return wh.build_bridge_company_people(rows, dims["dim_company"], dims["dim_people"], calendar, run_time, part=part)
        if name == "fct_investments":
            return wh.build_fct_investments(rows, rounds, dims["dim_company"], dims["dim_funds"], calendar, run_time, part)
        if name == "fct_ipos":
            return wh.build_fct_ipos(rows, dims["dim_company"], run_time, part)
        return wh.build_fct_acquisition(rows, dims["dim_company"], run_time, part)

    def extend_dependent(name: str) -> None:
        """Adds rows and fills in late rounds."""
        source, key, roles = DEPENDENT_SOURCES[name]
        before, last = size(name, key)
        with store.audit.step("warehouse", "transform", "staging", name):
            old_rows = naming_new(old[source], roles, new_dims).withColumn("_arrived", F.lit(False))
            names_new = reduce(or_, [F.col(r.key) > last_keys[r.dimension] for r in roles])
            # one look-up for both: every match of arrived rows is new, but only those of old rows that name a new dimension row
            part = F.when(F.col("_arrived"), 0).when(names_new, 1)
            rows = build(name, new[source].withColumn("_arrived", F.lit(True)).unionByName(old_rows), part)
            rows = rows.withColumn(key, F.col(key) + last).select(existing(name).columns)
        with store.audit.step("warehouse", "load", "staging_db", name):
            changed, repeats, table = 0, 0, f"warehouse/{name}"
            if name == "fct_investments":
                late = late_rounds(existing(name), old[source], wh.round_attributes(new["funding_rounds"], calendar)).checkpoint()
                changed, facts = late.agg(F.count(F.lit(1)), F.count_distinct("sk_investment_id")).first()
                repeats = changed - facts  # of facts whose round has arrived more than once
                if changed:
                    current[table] = versions[table] = layer.upsert_version(current[table], late, "dd_investment_id", with_rounds(run_time))
            added = append(table, rows)[1] + repeats
        report[name] = (name, before, changed, added, before + added)

    _run_wave(extend_dependent, DEPENDENT_TABLES, threads)
    if versions:
        layer.publish(list(versions.values()), tag="incremental-refresh")
    store.audit.flush()
    return rows_frame(spark, [report[n] for n in DIMENSIONS + DEPENDENT_TABLES], "table_name string, existing_rows bigint, changed_rows bigint, added_rows bigint, row_count bigint")
