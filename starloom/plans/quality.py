"""Source profiles and data-quality reports over the nine sources.

Profiles see the sources as their extracts return them (the milestone feed
limited to its staged date range); quality checks see whole tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import has_usd_rate, to_usd
from starloom.functions.text import clean_name, collapse_spaces, concat_present, entity_class, lower_trim
from starloom.operators import profiling, quality
from starloom.sources.readers import read_sources_from_files, read_table_files
from starloom.sources.tables import REFERENCES, SOFT_REFERENCES, SOURCE_NAMES, SOURCES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _profiled(spark, source_dir) -> dict[str, DataFrame]:
    srcs = read_sources_from_files(spark, source_dir, feed_limited=True)
    return {n: srcs[n] for n in SOURCE_NAMES}


def _whole(spark, source_dir) -> dict[str, DataFrame]:
    srcs = read_sources_from_files(spark, source_dir, feed_limited=False)
    return {n: srcs[n] for n in SOURCE_NAMES}


# Profiles ----------------------------------------------------------------------------------------


def build_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
                   for n, df in tables.items()])


def profile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each source as its extract returns it."""
    return build_row_counts(_profiled(spark, source_dir))


def profile_missing_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source column: count and share of NULL, empty-text or NaN values."""
    p = profiling.profile(spark, _profiled(spark, source_dir), "missing")
    return p.select("table_name", "column_name", "missing_count", "missing_pct")


def profile_null_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source column: count and share of NULL values only."""
    p = profiling.profile(spark, _profiled(spark, source_dir), "null")
    return p.select("table_name", "column_name", F.col("missing_count").alias("null_count"),
                    F.col("missing_pct").alias("null_pct"))


def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column positions, names and type names of each source as its files have them; reads no rows."""
    return _union([profiling.schema_rows(spark, n, spark.read.parquet(f"{source_dir}/{n}.parquet")) for n in SOURCE_NAMES])


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long profile: one row per table and column with type, sizes and missing share."""
    return profiling.profile(spark, _profiled(spark, source_dir), "missing")


def nest_profile(long_profile: DataFrame) -> DataFrame:
    """One row per table: sizes, a map of column types and a map of missing shares."""
    return long_profile.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        F.max("column_count").alias("column_count"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("column_name", "data_type")))).alias("column_types"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("column_name", "missing_pct")))).alias("missing_pct"),
    )


def profile_document(nested: DataFrame, creator: str, checked_on: dt.date) -> DataFrame:
    """The whole profile as one row (one JSON document): creator, dd/MM/yy date and tables.

    The nested frame holds one small row per source table, so the document is
    bounded by the number of tables, not by the data.
    """
    tables = F.map_from_entries(
        F.collect_list(F.struct("table_name", F.struct("row_count", "column_count", "column_types", "missing_pct")))
    )
    return nested.agg(tables.alias("tables")).select(
        F.lit(creator).alias("created_by"), F.lit(checked_on.strftime("%d/%m/%y")).alias("checking_date"), "tables"
    )


def write_profile_json(nested: DataFrame, path: str, creator: str = "starloom", checked_on: dt.date | None = None) -> None:
    """Write the profile as one JSON document (one file) at ``path``."""
    doc = profile_document(nested, creator, checked_on or dt.date.today())
    doc.coalesce(1).write.mode("errorifexists").json(path)


# Keys, nulls, references and fit ---------------------------------------------------------------

UNIQUE_CHECKS = [(n, list(SOURCES[n].primary_key)) for n in SOURCE_NAMES] + [("company", ["object_id"])]


def build_check_unique_key(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, key in UNIQUE_CHECKS:
        parts.append(quality.repeated_keys(tables[name], key).select(
            F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_name"), "key_value", "row_count"))
    return _union(parts)


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every primary or unique key value held by more than one row."""
    return build_check_unique_key(_whole(spark, source_dir))


def build_check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        quality.null_counts(tables[n], list(SOURCES[n].not_null)).select(F.lit(n).alias("table_name"), "*")
        for n in SOURCE_NAMES
    ])


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column declared not null."""
    return build_check_not_null(_whole(spark, source_dir))


def build_check_foreign_key(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    return _union([
        quality.orphans(tables[r.child_table], r.child_column, tables[r.parent_table], r.parent_column).select(
            F.lit(r.child_table).alias("child_table"), F.lit(r.child_column).alias("child_column"),
            "orphan_value", "orphan_rows")
        for r in references
    ])


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared references whose value is absent from the referenced table."""
    return build_check_foreign_key(_whole(spark, source_dir))


def build_orphan_reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    return build_check_foreign_key(tables, SOFT_REFERENCES).select(
        F.concat_ws(".", "child_table", "child_column").alias("reference"), "orphan_value", "orphan_rows"
    )


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References the warehouse silently drops: unknown people and organisations, investors without funds."""
    return build_orphan_reference_report(_whole(spark, source_dir))


def build_conform_schema(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for n in SOURCE_NAMES:
        spec = SOURCES[n]
        parts.append(quality.fit_violations(tables[n], list(spec.primary_key), spec.int32_columns, spec.text_limits)
                     .select(F.lit(n).alias("table_name"), "*"))
    return _union(parts)


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source values that overflow a 32-bit staging integer or exceed a declared text length."""
    return build_conform_schema(_whole(spark, source_dir))


STAMP_TIME = dt.datetime(2020, 1, 1)


def stamp_row_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """People rows with created_at and updated_at added as a fixed run time."""
    return quality.stamp_row_times(read_table_files(spark, source_dir, "people"), STAMP_TIME)


def build_duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.duplicate_counts(df).select(F.lit(n).alias("table_name"), "*") for n, df in tables.items()])


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated rows per source table."""
    return build_duplicate_row_report(_whole(spark, source_dir))


SCORECARD_RULES = ["repeated_key", "null_key", "overflow", "too_long", "orphan"]


def row_group(name: str) -> F.Column:
    """A number that rows with equal primary keys share. Rows dealt by it need no other shuffle for checks by key."""
    key, types = SOURCES[name].primary_key, dict(SOURCES[name].columns)
    if len(key) == 1 and types[key[0]] == "bigint":  # takes less room in a shuffle than a hash
        return F.coalesce(F.col(key[0]), F.lit(0)).cast("long")
    return F.xxhash64(*key)


def _all_set(columns) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def _broken_values(name: str, df: DataFrame, source: DataFrame, parents: dict[str, DataFrame]) -> DataFrame | None:
    """(_group, _broken): the values of each row group that break a unique key or a reference, as (column, value).

    Only row groups and checked values are shuffled, never whole rows.
    """
    found = []
    for (column,) in SOURCES[name].unique_keys:
        values = df.select("_group", F.lit(f"unique {column}").alias("rule"), F.col(column).cast("string").alias("value"))
        # nulls are spread and not counted; a filter on them would reach the table's scan, which the rows' own shuffle could not share then
        same = Window.partitionBy("value", F.when(F.col("value").isNull(), F.col("_group")))
        found.append(values.withColumn("_n", F.count("value").over(same)).where("_n > 1").drop("_n"))
    references = [r for r in REFERENCES if r.child_table == name]
    for parent, pk in sorted({(r.parent_table, r.parent_column) for r in references}):
        columns = [r.child_column for r in references if (r.parent_table, r.parent_column) == (parent, pk)]
        values = source.select("_group", F.explode(F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).alias("value")) for c in columns])).alias("v"))
        values = values.select("_group", "v.rule", "v.value").where("value IS NOT NULL")
        keys = parents[parent].select(F.col(pk).alias("_pk")).where("_pk IS NOT NULL")
        found.append(values.join(keys, values["value"] == keys["_pk"], "left_anti").withColumn("value", F.col("value").cast("string")))
    return _union(found).groupBy("_group").agg(F.collect_set(F.struct("rule", "value")).alias("_broken")) if found else None


def row_violation_flags(name: str, tables: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """The table's rows with one boolean per scorecard rule (``_repeated_key`` ... ``_orphan``).

    ``parents`` names the frames references are checked against (defaults to ``tables``). Rows that were dealt by a column
    ``_group``, their :func:`row_group`, stay where they are. ``source`` may name a frame that is cheaper to read and holds at
    least the same references.
    """
    spec = SOURCES[name]
    parents = parents or tables
    df = tables[name]
    base_cols = [c for c in df.columns if c != "_group"]
    overflow, too_long = quality.fit_flags(df, spec.int32_columns, spec.text_limits)
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.not_null])
    dealt = "_group" in df.columns
    df = df.withColumns({"_null_key": null_key, "_overflow": overflow, "_too_long": too_long})
    df = df if dealt else df.withColumn("_group", row_group(name))
    broken = _broken_values(name, df, df if source is None else source.withColumn("_group", row_group(name)), parents)
    df = df if dealt else df.repartition("_group")
    same_key = F.count(F.lit(1)).over(Window.partitionBy("_group", *spec.primary_key))
    df = df.withColumn("_repeated_key", _all_set(spec.primary_key) & (same_key > 1))
    if broken is None:
        return df.select(*base_cols, "_repeated_key", "_null_key", "_overflow", "_too_long", F.lit(False).alias("_orphan"))

    def breaks(rule: str, column: str) -> F.Column:
        pair = F.struct(F.lit(rule).alias("rule"), F.col(column).cast("string").alias("value"))
        return F.col(column).isNotNull() & F.coalesce(F.array_contains("_broken", pair), F.lit(False))

    repeated = [F.col("_repeated_key"), *[breaks(f"unique {c}", c) for (c,) in spec.unique_keys]]
    orphans = [breaks(r.child_column, r.child_column) for r in REFERENCES if r.child_table == name]
    return df.join(broken, "_group", "left").select(
        *base_cols, reduce(lambda a, b: a | b, repeated).alias("_repeated_key"), "_null_key", "_overflow", "_too_long",
        reduce(lambda a, b: a | b, orphans, F.lit(False)).alias("_orphan"))


def build_quality_scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for n in SOURCE_NAMES:
        flags = row_violation_flags(n, tables)
        one = flags.agg(*[F.count_if(F.col(f"_{r}")).alias(r) for r in SCORECARD_RULES])
        entries = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violating_rows")) for r in SCORECARD_RULES])
        parts.append(one.select(F.lit(n).alias("table_name"), F.inline(entries)))
    return _union(parts)


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and rule: rows with repeated keys, null keys, overflow, overlong text or orphan references."""
    return build_quality_scorecard(_whole(spark, source_dir))


# Entity ids, money and near-duplicates -----------------------------------------------------------

ENTITY_COLUMNS = [
    ("company", "object_id"), ("people", "object_id"), ("funds", "object_id"), ("funding_rounds", "object_id"),
    ("investments", "funded_object_id"), ("investments", "investor_object_id"), ("ipos", "object_id"),
    ("acquisition", "acquiring_object_id"), ("acquisition", "acquired_object_id"),
    ("relationships", "person_object_id"), ("relationships", "relationship_object_id"), ("milestones", "object_id"),
]


def build_classify_entity_prefix(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, c in ENTITY_COLUMNS:
        parts.append(tables[t].groupBy(entity_class(c).alias("entity_type")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(c).alias("distinct_ids")
        ).select(F.lit(f"{t}.{c}").alias("column_ref"), "entity_type", "rows", "distinct_ids"))
    return _union(parts)


def classify_entity_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix of companies, funds, people and unrecognised ids behind every entity-id column."""
    return build_classify_entity_prefix(_whole(spark, source_dir))


MONEY_COLUMNS = [
    ("funds", "raised_amount", "raised_currency_code"),
    ("funding_rounds", "raised_amount", "raised_currency_code"),
    ("funding_rounds", "pre_money_valuation", "pre_money_currency_code"),
    ("funding_rounds", "post_money_valuation", "post_money_currency_code"),
    ("ipos", "valuation_amount", "valuation_currency_code"),
    ("ipos", "raised_amount", "raised_currency_code"),
    ("acquisition", "price_amount", "price_currency_code"),
]


def build_convert_money_usd(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, amount, code in MONEY_COLUMNS:
        key = list(SOURCES[t].primary_key)
        parts.append(tables[t].where(F.col(amount).isNotNull()).select(
            F.lit(t).alias("table_name"), quality.key_text(key).alias("row_id"), F.lit(amount).alias("amount_column"),
            F.col(amount).cast("decimal(15,2)").alias("amount"), F.col(code).alias("currency_code"),
            to_usd(amount, code).alias("amount_usd"), has_usd_rate(code).alias("known_rate"),
        ))
    return _union(parts)


def convert_money_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every money amount with its currency and its US-dollar value at the fixed rates."""
    return build_convert_money_usd(_whole(spark, source_dir))


def build_currency_exposure(converted: DataFrame) -> DataFrame:
    return converted.groupBy("table_name", "currency_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_total"),
        F.sum("amount_usd").cast("decimal(28,2)").alias("usd_total"),
        F.bool_or("known_rate").alias("known_rate"),
    )


def currency_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money per table and currency code as written, with US-dollar totals."""
    return build_currency_exposure(build_convert_money_usd(_whole(spark, source_dir)))


def build_person_dedup_clusters(people: DataFrame) -> DataFrame:
    rows = people.distinct().select(
        "object_id",
        concat_present(" ", clean_name("first_name"), clean_name("last_name")).alias("full_name"),
        lower_trim("affiliation_name").alias("affiliation"),
    ).where(
        F.col("full_name").isNotNull() & F.col("affiliation").isNotNull()
        & ~F.col("affiliation").isin("", "unaffiliated") & F.col("object_id").isNotNull()
    ).distinct()
    clusters = rows.groupBy("full_name", "affiliation").agg(
        F.min("object_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    ).where(F.col("cluster_size") >= 2)
    return rows.join(clusters, ["full_name", "affiliation"]).select(
        "object_id", "cluster_id", "cluster_size", "full_name", "affiliation"
    )


def person_dedup_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """People records grouped by cleaned full name and affiliation."""
    return build_person_dedup_clusters(read_table_files(spark, source_dir, "people"))


def build_fund_name_dedup(funds: DataFrame) -> DataFrame:
    rows = funds.distinct().where(F.col("name").isNotNull()).select(
        collapse_spaces("name").alias("name_key"), "fund_id", "object_id"
    )
    return rows.groupBy("name_key").agg(
        F.count_distinct("fund_id").alias("funds"),
        F.count_distinct("object_id").alias("managers"),
        F.min("fund_id").alias("first_fund_id"),
    ).where(F.col("funds") >= 2)


def fund_name_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund names shared by more than one fund."""
    return build_fund_name_dedup(read_table_files(spark, source_dir, "funds"))


def source_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long profile of the nine sources, also saved as one dated JSON document."""
    from starloom.session import new_work_dir

    long_profile = source_profile(spark, source_dir)
    write_profile_json(nest_profile(long_profile), new_work_dir(spark, "profile") + "/profile.json")
    return long_profile


def sink_profile_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile nested per table, written as one JSON document and read back."""
    from starloom.session import new_work_dir

    path = new_work_dir(spark, "profile") + "/profile.json"
    write_profile_json(nest_profile(source_profile(spark, source_dir)), path)
    doc = spark.read.json(path, schema=(
        "created_by string, checking_date string, tables map<string, struct<row_count: bigint, "
        "column_count: int, column_types: map<string, string>, missing_pct: map<string, double>>>"))
    return doc.select(F.explode("tables").alias("table_name", "t")).select(
        "table_name", "t.row_count", "t.column_count", "t.column_types", "t.missing_pct"
    )
