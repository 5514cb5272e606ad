"""The full refresh: nine sources to staging, staging to the star, audited and atomic.

Layout of a warehouse store (one root folder, shared by the cluster):

* ``tables/`` -- every table version ever written plus one append-only
  manifest. A run writes all its versions first and publishes them with ONE
  manifest append at the end, so readers see the previous run or this run,
  never a mix and never a partial table.
* ``audit/`` -- the append-only audit log.
* Step versions are named from the run id and the step's inputs; a version
  whose write committed (``_SUCCESS``) records that the step finished, so a
  stopped run restarts where it stopped and reuses what it already wrote.

Table names in the manifest are ``staging/<source>``, ``quarantine/<source>``,
``warehouse/<table>`` and ``raw/<source>``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from dataclasses import dataclass
from functools import reduce
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import dim_date
from starloom.operators import quality
from starloom.plans import warehouse as wh
from starloom.plans.quality import SCORECARD_RULES, row_group, row_violation_flags
from starloom.session import new_work_dir, run_time as default_run_time
from starloom.sources.audit import AuditLog
from starloom.sources.layers import Layer
from starloom.sources.local import rows_frame
from starloom.sources.readers import feed_range, read_table_files
from starloom.sources.tables import FEED_END, FEED_START, LOAD_ORDER, SOURCES, dependants

class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a given step (an orderly stop)."""


@dataclass
class SourceSet:
    """How to extract each source, and a fingerprint of what each extract reads."""

    readers: dict[str, Callable[[SparkSession], DataFrame]]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.readers[name](spark)


def file_sources(source_dir: str, feed_start: str = FEED_START, feed_end: str = FEED_END) -> SourceSet:
    """Sources stored as table files in one folder; the feed limited to its date range."""

    def reader(name):
        def read(spark):
            df = read_table_files(spark, source_dir, name)
            return feed_range(df, feed_start, feed_end) if name == "milestones" else df

        return read

    return SourceSet({n: reader(n) for n in SOURCES})


def _fingerprint(df: DataFrame) -> str:
    """Identity of an extract's input: its files with their sizes and times.

    An input without files has no identity to go by, so it gets a new one and
    its step is repeated.
    """
    files = df.inputFiles()
    if not files:
        return uuid.uuid4().hex[:16]
    state = df.sparkSession.read.format("binaryFile").load(files).agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr(tuple(state)).encode()).hexdigest()[:16]


class WarehouseStore:
    """Tables, audit log and step progress of a warehouse under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = Layer(spark, f"{self.root}/tables")
        self.audit = AuditLog(spark, f"{self.root}/audit")

    # reading published tables ---------------------------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        return self.tables.read(f"{layer}/{name}")

    def published(self) -> dict[str, dict]:
        return self.tables.current()


# Staging ----------------------------------------------------------------------------------------


def _dedupe(name: str, df: DataFrame) -> DataFrame:
    """Distinct rows with ``_copies``, the number of source rows each stands for.

    Exact repeats count once; of milestone revisions only the latest
    updated_at stays (their copies then count as repeats too). Rows are dealt
    by ``_group``, so that whole rows are shuffled once for all checks.
    """
    rows = df.withColumn("_group", row_group(name)).repartition("_group").groupBy("_group", *df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if name != "milestones":
        return rows.withColumn("_keep", F.lit(True))
    latest = F.max("updated_at").over(Window.partitionBy("_group", "milestone_id"))
    return rows.withColumn("_keep", F.col("updated_at").eqNullSafe(latest))


def _staging_cols(name: str) -> list:
    spec = SOURCES[name]
    return [
        F.col(n).try_cast(spec.staging_type(n)).alias(n) if spec.staging_type(n) != t else F.col(n)
        for n, t in spec.columns
    ]


def _to_staging_types(name: str, df: DataFrame, run_time: dt.datetime) -> DataFrame:
    return quality.stamp_row_times(df.select(*_staging_cols(name)), run_time)


def stage_table(
    spark: SparkSession,
    name: str,
    extract: DataFrame,
    staged_parents: dict[str, DataFrame],
    run_time: dt.datetime,
    layer: Layer,
    version: str | None = None,
) -> dict:
    """Validate one extract and write its staged rows and its quarantine (unpublished).

    One pass: the distinct rows are flagged and written once, partitioned by
    outcome (staged, quarantined, or superseded by a later revision), and the
    counts are observed during that same write.
    """
    spec = SOURCES[name]
    rows = _dedupe(name, extract)
    kept = rows.where("_keep")
    flags = row_violation_flags(name, {name: kept}, parents={**staged_parents, name: kept}, source=extract)
    broken = F.concat_ws(",", *[F.when(F.col(f"_{r}"), F.lit(r)) for r in SCORECARD_RULES])
    flagged = flags.withColumn("_rules", broken).withColumn(
        "_outcome", F.when(F.col("_rules") == "", F.lit("staged")).otherwise(F.lit("quarantined"))
    )
    if name == "milestones":
        superseded = rows.where(~F.col("_keep")).select(
            *spec.column_names, "_copies", F.lit("").alias("_rules"), F.lit("superseded").alias("_outcome")
        )
        flagged = flagged.select(*spec.column_names, "_copies", "_rules", "_outcome").unionByName(superseded)
    quarantined = F.col("_outcome") == "quarantined"
    out = quality.stamp_row_times(
        flagged.select(
            *_staging_cols(name),
            F.lit(name).alias("table_name"),
            F.when(quarantined, quality.key_text(list(spec.primary_key))).alias("row_key"),
            F.col("_rules").alias("rules"),
            F.when(quarantined, F.to_json(F.struct(*spec.column_names))).alias("row_json"),
            "_copies", "_outcome",
        ),
        run_time,
    )
    obs = Observation(f"stage-{name}")
    out = out.observe(obs, *_outcome_metrics())
    v = layer.write_version(f"outcome/{name}", out, partition_by=["_outcome"], version=version)
    return _stage_result(name, layer, v, obs.get, version)


def _outcome_metrics():
    return [
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("copies"),
        F.count_if(F.col("_outcome") == "staged").alias("staged"),
        F.count_if(F.col("_outcome") == "quarantined").alias("quarantined"),
    ]


def _stage_result(name: str, layer: Layer, v: dict, c: dict, step_version: str | None = None) -> dict:
    spec = SOURCES[name]
    written = layer.read_version(v)
    staged_cols = [n for n, _ in spec.staging_columns]
    sv = layer.derived_version(v, f"staging/{name}", "_outcome=staged", written.select(staged_cols).schema,
                               c["staged"] == 0)
    qv = layer.derived_version(
        v, f"quarantine/{name}", "_outcome=quarantined",
        written.select("table_name", "row_key", "rules", "row_json").schema, c["quarantined"] == 0,
    )
    source_rows = int(c["copies"])
    return {
        "step_version": step_version or v["version"],
        "outcome": v,
        "staged": sv,
        "quarantine": qv,
        "source_rows": source_rows,
        "repeat_rows": source_rows - int(c["staged"]) - int(c["quarantined"]),
        "quarantined_rows": int(c["quarantined"]),
        "staged_rows": int(c["staged"]),
    }


def _resume_stage(name: str, layer: Layer, path: str, version: str) -> dict:
    """Step result of a staging step committed by an earlier attempt of the run."""
    v = {"table_name": f"outcome/{name}", "version": version, "path": path,
         "schema_json": layer.spark.read.parquet(path).schema.json()}
    c = layer.read_version(v).agg(*_outcome_metrics()).first().asDict()
    return _stage_result(name, layer, v, c, version)


def _step_version(run_id: str, *parts) -> str:
    fp = hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:12]
    return f"{run_id}.{fp}"


def _waves(names: list[str], deps) -> list[list[str]]:
    """Group names into waves whose members depend only on earlier waves."""
    done: list[str] = []
    waves = []
    left = list(names)
    while left:
        wave = [n for n in left if all(d in done for d in deps(n))]
        if not wave:
            raise ValueError(f"circular dependencies among {left}")
        waves.append(wave)
        done += wave
        left = [n for n in left if n not in wave]
    return waves


def _run_wave(fn, names: list[str], threads: int) -> dict:
    """Run ``fn(name)`` for independent names as concurrent Spark jobs; re-raise the first failure."""
    if threads <= 1 or len(names) == 1:
        return {n: fn(n) for n in names}
    with ThreadPoolExecutor(max_workers=min(threads, len(names))) as pool:
        futures = {n: pool.submit(fn, n) for n in names}
        return {n: f.result() for n, f in futures.items()}


def run_staging(
    spark: SparkSession,
    sources: SourceSet,
    store: WarehouseStore,
    run_id: str,
    run_time: dt.datetime,
    stop_after: str | None = None,
    resume: bool = True,
    threads: int = 4,
) -> dict[str, dict]:
    """Stage every source, parents before children; returns each table's step result.

    Tables without a reference between them are staged as concurrent jobs.
    A step's version name is derived from the run id and the step's inputs
    (the extract's files and the parent versions). A committed version with
    that name means the step already finished in an earlier attempt of this
    run, so it is reused instead of repeated.
    """
    done = store.tables.committed_versions(f"{run_id}.") if resume else {}
    results: dict[str, dict] = {}
    staged_frames: dict[str, DataFrame] = {}

    def stage(name: str) -> dict:
        spec = SOURCES[name]
        step = f"stage:{name}"
        try:
            extract = sources.read(spark, name)
        except Exception as exc:
            store.audit.record("sources", "extraction", "failed", spec.source_label, spec.file_name,
                               f"{type(exc).__name__}: {exc}")
            store.audit.flush()
            raise
        version = _step_version(run_id, step, _fingerprint(extract),
                                {p: results[p]["step_version"] for p in _parents(name)})
        found = done.get(f"outcome/{name}@{version}")
        if found:
            return _resume_stage(name, store.tables, found, version)
        with store.audit.step("sources", "extraction", spec.source_label, spec.file_name):
            extract.schema  # binds the extract; its rows are read once, by the load
        with store.audit.step("staging", "load", spec.source_label, name):
            return stage_table(spark, name, extract, dict(staged_frames), run_time, store.tables, version)

    for wave in _waves(LOAD_ORDER, _parents):
        if stop_after and stop_after.startswith("stage:") and stop_after[6:] in wave:
            wave = wave[: wave.index(stop_after[6:]) + 1]
        results.update(_run_wave(stage, wave, threads))
        for name in wave:
            staged_frames[name] = store.tables.read_version(results[name]["staged"])
            if stop_after == f"stage:{name}":
                store.audit.flush()
                raise RunStopped(stop_after)
    store.audit.flush()
    return {n: results[n] for n in LOAD_ORDER}


def _parents(name: str) -> list[str]:
    from starloom.sources.tables import REFERENCES

    return sorted({r.parent_table for r in REFERENCES if r.child_table == name and r.parent_table != name})


# Warehouse --------------------------------------------------------------------------------------

DIMENSIONS = ["dim_company", "dim_people", "dim_funds"]
DEPENDENT_TABLES = ["bridge_company_people", "fct_investments", "fct_ipos", "fct_acquisition"]


def run_warehouse(
    spark: SparkSession,
    staged: dict[str, dict],
    store: WarehouseStore,
    run_id: str,
    run_time: dt.datetime,
    stop_after: str | None = None,
    resume: bool = True,
    threads: int = 4,
) -> dict[str, dict]:
    """Build the seven tables from staged versions; dimensions first, then bridge and facts.

    The bridge and facts look up the dimension versions written in this run,
    read back from storage, so their keys are always this run's keys.
    """
    done = store.tables.committed_versions(f"{run_id}.") if resume else {}
    frames = {}
    for name in LOAD_ORDER:
        with store.audit.step("staging", "extraction", "staging_db", name):
            frames[name] = store.tables.read_version(staged[name]["staged"])
    cal = dim_date(spark)
    results: dict[str, dict] = {}
    dims: dict[str, DataFrame] = {}

    def builders(name):
        if name == "dim_company":
            return lambda: wh.build_dim_company(frames["company"], run_time)
        if name == "dim_people":
            return lambda: wh.build_dim_people(frames["people"], run_time)
        if name == "dim_funds":
            return lambda: wh.build_dim_funds(frames["funds"], run_time)
        if name == "bridge_company_people":
            return lambda: wh.build_bridge_company_people(
                frames["relationships"], dims["dim_company"], dims["dim_people"], cal, run_time)
        if name == "fct_investments":
            return lambda: wh.build_fct_investments(
                frames["investments"], frames["funding_rounds"], dims["dim_company"], dims["dim_funds"], cal, run_time)
        if name == "fct_ipos":
            return lambda: wh.build_fct_ipos(frames["ipos"], dims["dim_company"], run_time)
        return lambda: wh.build_fct_acquisition(frames["acquisition"], dims["dim_company"], run_time)

    inputs = {
        "dim_company": ["company"], "dim_people": ["people"], "dim_funds": ["funds"],
        "bridge_company_people": ["relationships", "dim_company", "dim_people"],
        "fct_investments": ["investments", "funding_rounds", "dim_company", "dim_funds"],
        "fct_ipos": ["ipos", "dim_company"], "fct_acquisition": ["acquisition", "dim_company"],
    }
    def build(name: str) -> dict:
        step = f"build:{name}"
        versions = [staged[i].get("step_version", staged[i]["staged"]["version"]) if i in staged
                    else results[i]["step_version"] for i in inputs[name]]
        version = _step_version(run_id, step, versions)
        found = done.get(f"warehouse/{name}@{version}")
        if found:
            v = {"table_name": f"warehouse/{name}", "version": version, "path": found,
                 "schema_json": spark.read.parquet(found).schema.json()}
            return {"version": v, "rows": store.tables.read_version(v).count(), "step_version": version}
        with store.audit.step("warehouse", "transform", "staging", name):
            table = builders(name)()
        with store.audit.step("warehouse", "load", "staging_db", name):
            obs = Observation(f"load-{name}")
            v = store.tables.write_version(
                f"warehouse/{name}", table.observe(obs, F.count(F.lit(1)).alias("rows")), version=version)
        return {"version": v, "rows": int(obs.get["rows"]), "step_version": version}

    for wave in (DIMENSIONS, DEPENDENT_TABLES):
        if stop_after and stop_after.startswith("build:") and stop_after[6:] in wave:
            wave = wave[: wave.index(stop_after[6:]) + 1]
        results.update(_run_wave(build, wave, threads))
        for name in wave:
            if name in DIMENSIONS:
                dims[name] = store.tables.read_version(results[name]["version"])
            if stop_after == f"build:{name}":
                store.audit.flush()
                raise RunStopped(stop_after)
    store.audit.flush()
    return results


def _write_calendar(store: WarehouseStore) -> dict:
    """A version of the calendar that the date keys of bridge and facts point to."""
    return store.tables.write_version("warehouse/dim_date", dim_date(store.spark))


def _summary(spark, staged: dict[str, dict] | None, built: dict[str, dict] | None) -> DataFrame:
    rows = []
    for name in LOAD_ORDER if staged else []:
        rows.append(("staging", name, int(staged[name]["staged_rows"])))
        rows.append(("quarantine", name, int(staged[name]["quarantined_rows"])))
    for name in (DIMENSIONS + DEPENDENT_TABLES) if built else []:
        rows.append(("warehouse", name, int(built[name]["rows"])))
    return rows_frame(spark, rows, "layer string, table_name string, row_count bigint")


def full_refresh(
    spark: SparkSession,
    sources: SourceSet,
    store: WarehouseStore,
    run_id: str | None = None,
    run_time: dt.datetime | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Stage the nine sources, build the seven warehouse tables and publish everything at once.

    A failing step raises after appending a failed audit row; nothing is
    published, so readers keep the previous tables. Passing the ``run_id`` of
    a stopped run resumes it: finished steps whose inputs are unchanged are
    reused, not repeated. Returns (layer, table_name, row_count).
    """
    resume = run_id is not None
    run_id = run_id or dt.datetime.now().strftime("run-%Y%m%dT%H%M%S%f")
    run_time = run_time or default_run_time()
    try:
        staged = run_staging(spark, sources, store, run_id, run_time, stop_after, resume)
        built = run_warehouse(spark, staged, store, run_id, run_time, stop_after, resume)
        versions = [staged[n][k] for n in LOAD_ORDER for k in ("staged", "quarantine")]
        versions += [built[n]["version"] for n in DIMENSIONS + DEPENDENT_TABLES]
        versions.append(_write_calendar(store))
        store.tables.publish(versions, tag=run_id)
    finally:
        store.audit.flush()
    return _summary(spark, staged, built)


def staging_refresh(
    spark: SparkSession, sources: SourceSet, store: WarehouseStore, run_id: str | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Stage the nine sources with quarantine and publish the staging layer.

    Returns (table_name, source_rows, repeat_rows, quarantined_rows, staged_rows).
    """
    resume = run_id is not None
    run_id = run_id or dt.datetime.now().strftime("stage-%Y%m%dT%H%M%S%f")
    staged = run_staging(spark, sources, store, run_id, run_time or default_run_time(), resume=resume)
    store.tables.publish([staged[n][k] for n in LOAD_ORDER for k in ("staged", "quarantine")], tag=run_id)
    rows = [(n, staged[n]["source_rows"], staged[n]["repeat_rows"], staged[n]["quarantined_rows"], staged[n]["staged_rows"])
            for n in LOAD_ORDER]
    return rows_frame(spark, 
        rows, "table_name string, source_rows bigint, repeat_rows bigint, quarantined_rows bigint, staged_rows bigint"
    )


def warehouse_refresh(
    spark: SparkSession, store: WarehouseStore, run_id: str | None = None, run_time: dt.datetime | None = None
) -> DataFrame:
    """Rebuild and publish the seven warehouse tables from the published staging layer."""
    resume = run_id is not None
    run_id = run_id or dt.datetime.now().strftime("build-%Y%m%dT%H%M%S%f")
    cur = store.published()
    staged = {n: {"staged": cur[f"staging/{n}"]} for n in LOAD_ORDER}
    built = run_warehouse(spark, staged, store, run_id, run_time or default_run_time(), resume=resume)
    store.tables.publish([*(built[n]["version"] for n in DIMENSIONS + DEPENDENT_TABLES), _write_calendar(store)], tag=run_id)
    return rows_frame(spark, [(n, built[n]["rows"]) for n in DIMENSIONS + DEPENDENT_TABLES],
                                 "table_name string, row_count bigint")


def cascade_refresh(
    spark: SparkSession, sources: SourceSet, store: WarehouseStore, table: str, run_time: dt.datetime | None = None
) -> None:
    """Refresh one staging table and empty every table that references it, in one publish."""
    run_time = run_time or default_run_time()
    cur = store.published()
    parents = {p: store.read("staging", p) for p in _parents(table)}
    spec = SOURCES[table]
    extract = sources.read(spark, table)
    with store.audit.step("sources", "extraction", spec.source_label, spec.file_name):
        extract.schema
    with store.audit.step("staging", "load", spec.source_label, table):
        res = stage_table(spark, table, extract, parents, run_time, store.tables)
    versions = [res["staged"], res["quarantine"]]
    for dep in dependants(table):
        empty = rows_frame(spark, [], store.tables.read_version(cur[f"staging/{dep}"]).schema)
        versions.append(store.tables.write_version(f"staging/{dep}", empty))
    store.tables.publish(versions, tag=f"cascade:{table}")
    store.audit.flush()


def validated_replace(
    spark: SparkSession, sources: SourceSet, store: WarehouseStore, run_time: dt.datetime | None = None
) -> DataFrame:
    """Replace each staging table only if all its rows fit the declared constraints.

    Nothing is removed first: repeated rows count as repeated keys. References
    are checked against the parent sources as read. A rejected table keeps
    its previous version; every load is audited as success or failed.
    """
    run_time = run_time or default_run_time()
    extracts = {n: sources.read(spark, n) for n in LOAD_ORDER}
    out = []
    versions = []
    for name in LOAD_ORDER:
        spec = SOURCES[name]
        with store.audit.step("sources", "extraction", spec.source_label, spec.file_name):
            extracts[name].schema
        flags = row_violation_flags(name, extracts)
        any_flag = reduce(lambda a, b: a | b, [F.col(f"_{r}") for r in SCORECARD_RULES])
        c = flags.agg(F.count(F.lit(1)).alias("n"), F.count_if(any_flag).alias("bad")).first()
        if c["bad"] > 0:
            store.audit.record("staging", "load", "failed", spec.source_label, name,
                               f"rejected: {c['bad']} rows break declared constraints")
            out.append((name, "rejected", 0, int(c["bad"])))
            continue
        with store.audit.step("staging", "load", spec.source_label, name):
            versions.append(store.tables.write_version(f"staging/{name}", _to_staging_types(name, extracts[name], run_time)))
        out.append((name, "replaced", int(c["n"]), 0))
    if versions:
        store.tables.publish(versions, tag="validated-replace")
    store.audit.flush()
    return rows_frame(spark, out, "table_name string, outcome string, rows_written bigint, violation_rows bigint")


# Jobs over a folder of source table files -------------------------------------------------------


def _store(spark, purpose):
    return WarehouseStore(spark, new_work_dir(spark, purpose))


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, validate, build and publish the warehouse in one audited run; per-layer row counts."""
    return full_refresh(spark, file_sources(source_dir), _store(spark, "full-refresh"))


def staging_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the nine sources into typed staging tables, quarantining rows that break constraints."""
    return staging_refresh(spark, file_sources(source_dir), _store(spark, "staging-refresh"))


def warehouse_build_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the seven warehouse tables from freshly staged sources."""
    store = _store(spark, "build-refresh")
    staging_refresh(spark, file_sources(source_dir), store)
    return warehouse_refresh(spark, store)


def warehouse_refresh_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full refresh stopped after staging and two dimensions, then resumed to completion."""
    store = _store(spark, "restart")
    sources = file_sources(source_dir)
    run_id = "resumable-run"
    try:
        full_refresh(spark, sources, store, run_id=run_id, stop_after="build:dim_people")
    except RunStopped:
        pass
    return full_refresh(spark, sources, store, run_id=run_id)


def audit_log_clean_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit rows one clean full refresh appends."""
    store = _store(spark, "audit")
    full_refresh(spark, file_sources(source_dir), store)
    return store.audit.read().select("step", "process", "status", "source", "table_name")


def scan_staging_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged funding rounds read back by name, with an audit row for the read."""
    store = _store(spark, "scan-staging")
    staging_refresh(spark, file_sources(source_dir), store)
    with store.audit.step("staging", "extraction", "staging_db", "funding_rounds"):
        df = store.read("staging", "funding_rounds")
    store.audit.flush()
    return df


def scan_warehouse_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published company dimension read back with its surrogate keys."""
    store = _store(spark, "scan-warehouse")
    staging_refresh(spark, file_sources(source_dir), store)
    warehouse_refresh(spark, store)
    return store.read("warehouse", "dim_company")


def sink_staging_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace each staging table only when all its rows fit; otherwise keep the old one."""
    return validated_replace(spark, file_sources(source_dir), _store(spark, "validated-replace"))


def sink_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys of each published warehouse table: dense 1..N after a refresh."""
    store = _store(spark, "sink-warehouse")
    staging_refresh(spark, file_sources(source_dir), store)
    warehouse_refresh(spark, store)
    keys = {
        "dim_company": "sk_company_id", "dim_people": "sk_people_id", "dim_funds": "sk_fund_id",
        "bridge_company_people": "sk_company_people_id", "fct_investments": "sk_investment_id",
        "fct_ipos": "sk_ipo_id", "fct_acquisition": "sk_acquisition_id",
    }
    parts = [
        store.read("warehouse", t).agg(
            F.count(F.lit(1)).alias("row_count"), F.min(k).alias("min_key"),
            F.coalesce(F.max(k), F.lit(0)).cast("long").alias("max_key"), F.count_distinct(k).alias("distinct_keys"),
        ).select(F.lit(t).alias("table_name"), "*")
        for t, k in keys.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def sink_cascade_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging row counts after refreshing company alone: its dependants are emptied."""
    store = _store(spark, "cascade")
    sources = file_sources(source_dir)
    staging_refresh(spark, sources, store)
    cascade_refresh(spark, sources, store, "company")
    parts = [store.read("staging", n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in LOAD_ORDER]
    return reduce(lambda a, b: a.unionByName(b), parts)


def raw_lake_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy each source unchanged to the raw layer, publishing only complete copies."""
    return snapshot_raw(spark, file_sources(source_dir), _store(spark, "raw-lake"))


def snapshot_raw(spark: SparkSession, sources: SourceSet, store: WarehouseStore) -> DataFrame:
    """Write every source as read into ``raw/<source>``; publish all copies once all are written."""
    versions = []
    for name in LOAD_ORDER:
        versions.append(store.tables.write_version(f"raw/{name}", sources.read(spark, name)))
    store.tables.publish(versions, tag="raw-snapshot")
    parts = []
    for v in versions:
        df = store.tables.read_version(v)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(v["table_name"].split("/", 1)[1]).alias("table_name"), "row_count",
            F.lit(len(df.columns)).alias("column_count")))
    return reduce(lambda a, b: a.unionByName(b), parts)
