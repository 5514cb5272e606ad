"""Dense, repeatable surrogate keys over a total order.

A global ``row_number()`` window runs in one partition, and
``monotonically_increasing_id`` is neither dense nor stable. Instead the rows
are range-partitioned on the order, sorted inside each range and materialised
once with a reliable checkpoint, so the range bounds (which Spark samples) are
fixed. Each range is counted, the counts become offsets (one small row per
range, a proven size bound), and every row's key is its range offset plus its
position inside the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in the low 33 bits


def range_slices(df: DataFrame, order_by: list, num_partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """Range-partition and sort ``df`` by ``order_by`` and fix the result with a reliable checkpoint.

    Adds ``_sk_part`` (the slice number, slices in order) and ``_sk_pos``
    (``monotonically_increasing_id``, increasing within a slice). Hot values of
    a leading order column spread over consecutive slices instead of one task.
    With ``distinct``, repeated rows count once; as they meet in a slice, this
    takes no shuffle of its own.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(n, *order)
    return (
        (ranged.distinct() if distinct else ranged)
        .sortWithinPartitions(*order)
        .withColumn("_sk_part", F.spark_partition_id())
        .withColumn("_sk_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def assign_surrogate_key(
    df: DataFrame,
    key_name: str,
    order_by: list,
    num_partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``key_name`` numbering rows 1..N by ``order_by`` (ascending, NULLs first).

    ``order_by`` must be a total order for the keys to be repeatable; callers add
    tie-breaking columns where the natural order has ties. With ``distinct``,
    repeated rows are numbered once. The result is range-partitioned and sorted
    by the order.
    """
    ranged = range_slices(df, order_by, num_partitions, distinct)
    counts = ranged.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("_sk_rows"))
    # One row per range partition: a single-partition window over it is bounded by n.
    offsets = counts.select(
        "_sk_part",
        (F.sum("_sk_rows").over(Window.orderBy("_sk_part")) - F.col("_sk_rows")).alias("_sk_offset"),
    )
    in_part = F.col("_sk_pos") - F.shiftleft(F.col("_sk_part").cast("long"), _POS_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_sk_part")
        .withColumn(key_name, (F.col("_sk_offset") + in_part + 1).cast("long"))
        .drop("_sk_part", "_sk_pos", "_sk_offset")
    )


def surrogate_key_query(df: DataFrame, key_col: str, key_name: str = "surrogate_key") -> DataFrame:
    """Keys 1..N for ``df`` ordered by its unique ``key_col``; returns (key_col, key_name)."""
    keyed = assign_surrogate_key(df.select(key_col), key_name, [key_col])
    return keyed.select(key_col, key_name)
