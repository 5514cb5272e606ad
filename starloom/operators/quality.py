"""Data-quality checks that return their violations as DataFrames.

Checks never fail on their own; loaders decide what a violation means
(reject the table, or quarantine the rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def key_text(cols: list[str]) -> F.Column:
    """A key as text; composite keys joined with '|'."""
    parts = [F.col(c).cast("string") for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """(key_value, row_count) of every non-NULL key held by two or more rows."""
    nonnull = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in key)))
    return (
        nonnull.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        .select(key_text(key).alias("key_value"), "row_count")
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, null_rows) for each column, zeros included, from one aggregate."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return one.select(F.inline(entries))


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """(orphan_value, orphan_rows): non-NULL child values equal to no parent value."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    values = child.select(F.col(fk).alias("_v")).where(F.col("_v").isNotNull())
    missing = values.join(keys, values["_v"] == keys["_pk"], "left_anti")
    return missing.groupBy("_v").agg(F.count(F.lit(1)).alias("orphan_rows")).select(
        F.col("_v").cast("string").alias("orphan_value"), "orphan_rows"
    )


def fit_violations(df: DataFrame, key: list[str], int32_columns, text_limits: dict) -> DataFrame:
    """(row_key, column_name, value, rule) per offending value: 32-bit overflow or overlong text.

    One pass: each row yields an array of its violations, exploded.
    """
    checks = []
    for c in int32_columns:
        if c in df.columns:
            bad = F.col(c).isNotNull() & ~F.col(c).between(INT32_MIN, INT32_MAX)
            checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit("overflow").alias("rule"))))
    for c, limit in text_limits.items():
        if limit is not None and c in df.columns:
            bad = F.length(F.col(c)) > limit
            checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit("too_long").alias("rule"))))
    if not checks:
        return df.sparkSession.createDataFrame([], "row_key string, column_name string, value string, rule string")
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(key_text(key).alias("row_key"), F.explode(found).alias("v")).select(
        "row_key", "v.column_name", "v.value", "v.rule"
    )


def fit_flags(df: DataFrame, int32_columns, text_limits: dict) -> tuple[F.Column, F.Column]:
    """Row-level booleans: any 32-bit overflow, any overlong text."""
    over = [F.col(c).isNotNull() & ~F.col(c).between(INT32_MIN, INT32_MAX) for c in int32_columns if c in df.columns]
    long_ = [F.coalesce(F.length(F.col(c)) > limit, F.lit(False)) for c, limit in text_limits.items()
             if limit is not None and c in df.columns]

    def any_of(xs):
        if not xs:
            return F.lit(False)
        out = xs[0]
        for x in xs[1:]:
            out = out | x
        return F.coalesce(out, F.lit(False))

    return any_of(over), any_of(long_)


def stamp_row_times(df: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Add ``created_at`` and ``updated_at`` as ``run_time`` where the input lacks them; existing values stay."""
    t = F.lit(run_time).cast("timestamp_ntz")
    for c in ("created_at", "updated_at"):
        if c not in df.columns:
            df = df.withColumn(c, t)
    return df


def duplicate_counts(df: DataFrame) -> DataFrame:
    """(total_rows, distinct_rows, repeated_rows), rows equal when every column is equal (NULLs equal)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"), "distinct_rows",
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )
