"""Column profiles: schema, row counts and missing-value shares.

Every statistic of a table comes from ONE aggregate over one scan (a
``count_if`` per column), then unpivoted to one row per column, instead of
one count job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.local import rows_frame


def is_missing(df: DataFrame, column: str, kind: str = "missing") -> F.Column:
    """Missing test by type: NULL; also ``''`` for strings and NaN for floating columns.

    ``kind='null'`` counts only NULL.
    """
    c = F.col(f"`{column}`")
    if kind == "null":
        return c.isNull()
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def half_up_pct(count_col: str, total_col: str) -> F.Column:
    """100 * count / total rounded half-up to 2 places, computed in integers; NULL when total is 0."""
    m, t = F.col(count_col).cast("long"), F.col(total_col).cast("long")
    return F.when(t > 0, F.floor((m * 20000 + t) / (t * 2)).cast("double") / 100)


def schema_rows(spark: SparkSession, table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, position, column_name, data_type, column_count); reads no rows."""
    fields = df.schema.fields
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString(), len(fields)) for i, f in enumerate(fields)]
    schema = "table_name string, position int, column_name string, data_type string, column_count int"
    return rows_frame(spark, rows, schema)


def column_counts(table_name: str, df: DataFrame, kind: str = "missing") -> DataFrame:
    """One row per column of ``df`` with its position, type, row count and missing count.

    The counts come from one aggregate; the schema facts ride along as literals,
    so no join is needed.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(df, f.name, kind)).alias(f"_m{i}") for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_m{i}").alias("missing_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return one.select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"),
        "position",
        "column_name",
        "data_type",
        F.lit(len(fields)).alias("column_count"),
        "row_count",
        "missing_count",
    )


def profile(spark: SparkSession, tables: dict[str, DataFrame], kind: str = "missing") -> DataFrame:
    """Long profile of several tables: schema columns plus row and missing counts and share."""
    parts = [column_counts(name, df, kind) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("missing_pct", half_up_pct("missing_count", "row_count"))
