"""Dimension lookups: natural key to surrogate key, role-playing and calendar joins.

Entity dimensions grow with the data, so they are joined without hints:
Spark broadcasts them only when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise uses a sort-merge join,
where adaptive execution splits skewed keys. Only the calendar, whose size is
fixed by its date range, is broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict) -> DataFrame:
    """Select target columns from source expressions: ``{target: column name or Column}``."""
    return df.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def lookup_surrogate(df: DataFrame, dim: DataFrame, fk: str, nk: str, sk: str, alias: str | None = None) -> DataFrame:
    """Inner-join ``df.fk`` to ``dim.nk`` and add ``dim.sk`` (as ``alias``).

    Unmatched rows drop out; a natural key held by several dimension rows
    multiplies the row, once per match. NULL keys never match.
    """
    alias = alias or sk
    tmp = f"_nk_{alias}"
    right = dim.select(F.col(nk).alias(tmp), F.col(sk).alias(alias)).where(F.col(tmp).isNotNull())
    return df.join(right, df[fk] == right[tmp], "inner").drop(tmp)


def lookup_roles(df: DataFrame, dim: DataFrame, roles: dict, nk: str, sk: str) -> DataFrame:
    """Look up one dimension once per role: ``roles = {fk column: output key name}``; all must match."""
    for fk, alias in roles.items():
        df = lookup_surrogate(df, dim, fk, nk, sk, alias)
    return df


def require_calendar(df: DataFrame, dim_date: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose every date key is non-NULL and present in the calendar."""
    cal = F.broadcast(dim_date.select("date_id").distinct())
    for k in keys:
        df = df.join(cal, df[k] == cal["date_id"], "left_semi")
    return df


def enrich_left(df: DataFrame, other: DataFrame, on: str, columns: list[str]) -> DataFrame:
    """Add ``columns`` of ``other`` by the shared column ``on``; unmatched rows keep NULLs."""
    return df.join(other.select(on, *columns), on, "left")
