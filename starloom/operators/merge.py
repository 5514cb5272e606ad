"""Upserts without a table format: merge a batch into a keyed table and publish a new version.

The merge is a full outer join on the key, so each key's winner is chosen in
parallel; re-applying the same batch yields the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_key


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per key: the greatest ``version_col``, ties broken by the greatest whole row."""
    others = [c for c in df.columns if c not in (key, version_col)]
    best = df.groupBy(key).agg(F.max(F.struct(F.col(version_col), *[F.col(c) for c in others])).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in [version_col] + others]).select(df.columns)


def replace_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``existing`` with all rows of the batch's keys replaced by the batch's rows; a null key counts as a key."""
    keys = batch.select(F.col(key).alias("_key")).distinct()
    return existing.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti").unionByName(batch)


def upsert(existing: DataFrame, batch: DataFrame, key: str, version_col: str) -> DataFrame:
    """Merge ``batch`` into ``existing`` by ``key``: the later ``version_col`` wins, the batch on ties.

    Keys only in ``existing`` stay unchanged; nothing is deleted. Exact repeats
    in the batch count once, and several batch rows of one key reduce to the latest.
    """
    b = latest_per_key(batch.distinct(), key, version_col)
    e = existing.alias("e")
    bb = b.alias("b")
    joined = e.join(bb, F.col(f"e.{key}") == F.col(f"b.{key}"), "full")
    take_batch = F.col(f"b.{key}").isNotNull() & (
        F.col(f"e.{key}").isNull()
        | F.col(f"e.{version_col}").isNull()
        | F.col(f"b.{version_col}").isNull()
        | (F.col(f"b.{version_col}") >= F.col(f"e.{version_col}"))
    )
    return joined.select(
        *[F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in existing.columns]
    )


def merge_dimension(
    existing: DataFrame,
    batch: DataFrame,
    nk: str,
    sk: str,
    order_col: str,
    attributes: list[str],
    run_time: dt.datetime,
) -> DataFrame:
    """Merge cleaned batch rows into a keyed dimension, keeping surrogate keys stable.

    ``batch`` has ``nk``, ``order_col`` and ``attributes``. A natural key already
    present keeps its ``sk`` and takes the batch's attributes; new natural keys
    get keys after the current maximum, numbered in ``order_col`` order. Rows
    the batch does not touch keep everything, ``updated_at`` included.
    """
    t = F.lit(run_time).cast("timestamp_ntz")
    one_per_nk = batch.groupBy(nk).agg(
        F.min(F.struct(F.col(order_col), *[F.col(a) for a in attributes])).alias("_b")
    ).select(nk, *[F.col(f"_b.{c}").alias(c) for c in [order_col] + attributes])
    cur = existing.groupBy(nk).agg(F.min(F.struct(F.col(sk), *[F.col(c) for c in attributes + ["created_at", "updated_at"]])).alias("_e")) \
        .select(nk, *[F.col(f"_e.{c}").alias(c) for c in [sk] + attributes + ["created_at", "updated_at"]])
    same_key = F.col(f"e.{nk}").eqNullSafe(F.col(f"b.{nk}"))
    max_sk = existing.agg(F.coalesce(F.max(sk), F.lit(0)).alias("_max")).withColumn("_one", F.lit(1))
    updated = cur.alias("e").join(one_per_nk.alias("b"), same_key, "left").select(
        F.col(f"e.{nk}").alias(nk),
        F.col(f"e.{sk}").alias(sk),
        *[F.when(F.col(f"b.{order_col}").isNotNull(), F.col(f"b.{a}")).otherwise(F.col(f"e.{a}")).alias(a)
          for a in attributes],
        F.col("e.created_at").alias("created_at"),
        F.when(F.col(f"b.{order_col}").isNotNull(), t).otherwise(F.col("e.updated_at")).alias("updated_at"),
    )
    new = one_per_nk.alias("b").join(cur.select(nk).alias("e"), same_key, "left_anti")
    # the current maximum key is a single row: joined by broadcast, not a cross product of data
    numbered = assign_surrogate_key(new, "_new_sk", [order_col, nk]).withColumn("_one", F.lit(1)).join(
        F.broadcast(max_sk), "_one")
    added = numbered.select(
        nk, (F.col("_max") + F.col("_new_sk")).cast("long").alias(sk), *attributes,
        t.alias("created_at"), t.alias("updated_at"),
    )
    return updated.unionByName(added).select(existing.columns)
