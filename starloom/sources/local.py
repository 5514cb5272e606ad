"""Small frames of driver-side metadata rows (audit rows, manifest rows, run summaries).

Built from literal expressions, so no Python worker is started to decode them.
Only for bounded metadata, never for data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _lit(v, dtype: T.DataType):
    if v is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(v.isoformat(sep=" ") if isinstance(v, dt.datetime) else str(v)).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit(v.isoformat() if isinstance(v, dt.date) else str(v)).cast(dtype)
    return F.lit(v).cast(dtype)


def rows_frame(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A DataFrame of ``rows`` (a short list) with ``schema`` (StructType or DDL string)."""
    if isinstance(schema, str):
        schema = _ddl(spark, schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[_lit(v, f.dataType).alias(f.name) for v, f in zip(r, schema.fields)]) for r in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _ddl(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.range(0).selectExpr(*[f"CAST(NULL AS {t}) AS `{n}`" for n, t in _split_ddl(ddl)]).schema


def _split_ddl(ddl: str) -> list[tuple[str, str]]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    pairs = []
    for part in out:
        name, typ = part.strip().split(" ", 1)
        pairs.append((name.strip("`"), typ.strip()))
    return pairs
