"""Gapless row numbers in a sort order, computed without a single-task window.

The rows are range-partitioned by the order, numbered within each partition,
and shifted by the number of rows in all earlier partitions. The partitioned
rows are checkpointed once: range bounds come from sampling, so the counting
and the numbering must read the same materialized partitions. Only one count
per partition enters the offset step, so no task ever holds more than its own
range of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import work_root


def dense_row_ids(df: DataFrame, order_col: str, id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """`df` with `id_col` = 1, 2, ... following ascending `order_col` (ties broken by the row's other values)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_pid").orderBy(order_col, *[c for c in df.columns if c != order_col])
    numbered = ranged.withColumn("_rn", F.row_number().over(within))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: the running total is a window over at most `n` rows.
    offsets = counts.withColumn(
        "_offset", F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(id_col, (F.col("_offset") + F.col("_rn")).cast("int")).drop("_pid", "_rn", "_offset")
