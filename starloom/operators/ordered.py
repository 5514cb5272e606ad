"""Running (ordered) window calculations that stay parallel under skewed groups.

``row_number``, running sums and ``lag`` over ``Window.partitionBy(key)`` put
every row of a key into one task; a company holding a third of all rounds
would make that task hold a third of the data. Here the rows are range
partitioned on (key, order) into ordered slices, so a hot key spans several
slices. Each slice computes its local running values; a small per-(slice,
key) summary gives every slice the count, sum and last value carried in from
earlier slices of the same key, which are added back with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import range_slices


def ordered_running(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    sum_col: str | None = None,
    lag_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_row_number`` (1..n per key), ``_running_sum`` of ``sum_col`` and ``_lag`` of ``lag_col``.

    ``order_by`` must order rows within a key totally. NULL values of
    ``sum_col`` add nothing, as in SQL ``SUM``.
    """
    sliced = range_slices(df, partition_by + order_by, num_partitions)
    local_key = ["_sk_part"] + partition_by
    w = Window.partitionBy(*local_key).orderBy(*order_by)
    local = sliced.withColumn("_l_rn", F.row_number().over(w))
    summary_aggs = [F.count(F.lit(1)).alias("_s_n")]
    if sum_col:
        local = local.withColumn(
            "_l_sum", F.sum(sum_col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        summary_aggs.append(F.sum(sum_col).alias("_s_sum"))
    if lag_col:
        local = local.withColumn("_l_lag", F.lag(lag_col).over(w))
        summary_aggs.append(F.max_by(F.col(lag_col), F.col("_sk_pos")).alias("_s_last"))
    summary = sliced.groupBy(*local_key).agg(*summary_aggs)
    wc = Window.partitionBy(*partition_by).orderBy("_sk_part")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_s_n").over(before), F.lit(0)).alias("_c_n")]
    if sum_col:
        carry_cols.append(F.sum("_s_sum").over(before).alias("_c_sum"))
    if lag_col:
        carry_cols.append(F.lag("_s_last").over(wc).alias("_c_last"))
    carry = summary.select(*local_key, *carry_cols)
    # NULL-safe on the key, so rows with a NULL key form their own group as in a window.
    lc, cc = local.alias("l"), carry.alias("c")
    cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"c.{c}")) for c in local_key]
    joined = lc.join(cc, cond).select("l.*", *[F.col(f"c.{c}") for c in carry.columns if c.startswith("_c_")])
    out = joined.withColumn("_row_number", F.col("_l_rn") + F.col("_c_n"))
    if sum_col:
        out = out.withColumn(
            "_running_sum",
            F.when(F.col("_c_sum").isNull(), F.col("_l_sum"))
            .when(F.col("_l_sum").isNull(), F.col("_c_sum"))
            .otherwise(F.col("_l_sum") + F.col("_c_sum")),
        )
    if lag_col:
        out = out.withColumn("_lag", F.when(F.col("_l_rn") == 1, F.col("_c_last")).otherwise(F.col("_l_lag")))
    drop = [c for c in out.columns if c.startswith(("_l_", "_c_", "_sk_"))]
    return out.drop(*drop)
