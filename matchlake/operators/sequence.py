"""Ordered running counts and sums per group that stay balanced under skew.

A plain ``Window.partitionBy(group).orderBy(...)`` sends each group to one
task, so a player holding a third of all rows would be processed by a single
task. Here rows are range-partitioned on (group, order) instead: a hot group is
cut into contiguous slices across many partitions. Each slice is numbered
locally, the per-slice totals (at most one row per group and partition) give
each slice its offset, and one join adds the offsets back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_total(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                  out: str = "seq", value: str | Column | None = None,
                  partitions: int | None = None,
                  checkpoint=lambda d: d.checkpoint(eager=True)) -> DataFrame:
    """Adds ``out``: the running count (or sum of ``value``) within the group, inclusive.

    ``order_cols`` must order rows within a group totally (add tie-breakers), so
    that the result is deterministic. Counts start at 1.

    The slices are sampled from the data, so the locally numbered rows are
    checkpointed once: the totals and the final join then read the same slices.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in group_cols]
    orders = [_c(o) for o in order_cols]
    val = F.lit(1).cast("bigint") if value is None else _c(value).cast("bigint")
    ranged = (df.withColumn("_val", val)
              .repartitionByRange(n, *groups, *orders)
              .withColumn("_slice", F.spark_partition_id()))
    local_w = (Window.partitionBy("_slice", *group_cols).orderBy(*orders)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = checkpoint(ranged.withColumn("_local", F.sum("_val").over(local_w)))
    totals = local.groupBy("_slice", *group_cols).agg(F.sum("_val").alias("_total"))
    off_w = (Window.partitionBy(*group_cols).orderBy("_slice")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_slice", *group_cols,
                            F.coalesce(F.sum("_total").over(off_w), F.lit(0)).alias("_offset"))
    o = offsets.alias("_o")
    cond = F.col("_l._slice") == F.col("_o._slice")
    for g in group_cols:
        cond = cond & F.col(f"_l.{g}").eqNullSafe(F.col(f"_o.{g}"))
    joined = local.alias("_l").join(o, cond, "inner")
    keep = [F.col(f"_l.{c}") for c in df.columns]
    return joined.select(*keep, (F.col("_l._local") + F.col("_o._offset")).alias(out))
