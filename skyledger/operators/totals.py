"""Running totals of partials that arrive in batches, kept in versions.

Sums and counts add up, so each batch only folds its own partials into the totals of
the batch before it. Every version is written whole and is trusted once it is finished.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources import sinks


def versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers of the finished `v=<n>` folders under `path`; one left half-written has no success marker."""
    if not sinks.path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in fs.listStatus(hpath)]
    names = [folder.getName() for folder in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())


def fold_totals(batch_pieces: DataFrame, totals_root: str, epoch_id: int, keys: Sequence[str],
                schema: T.StructType) -> None:
    """Write running totals for `epoch_id`: the totals of the latest earlier epoch plus this batch's pieces.

    Each version is built from the one before it, never from itself, so a re-run
    of an epoch writes the same version again.
    """
    spark = batch_pieces.sparkSession
    earlier = [v for v in versions(spark, totals_root) if v < epoch_id]
    combined = batch_pieces.select(*schema.fieldNames())
    if earlier:
        previous = spark.read.schema(schema).parquet(os.path.join(totals_root, f"v={earlier[-1]}"))
        combined = previous.unionByName(combined)
    sums = [F.sum(c).alias(c) for c in schema.fieldNames() if c not in keys]
    combined.groupBy(*keys).agg(*sums).write.mode("overwrite").parquet(os.path.join(totals_root, f"v={epoch_id}"))


def latest_totals(spark: SparkSession, totals_root: str, schema: T.StructType) -> DataFrame:
    found = versions(spark, totals_root)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(totals_root, f"v={found[-1]}"))


def totals_schema(key: T.StructField, measures: Sequence[str]) -> T.StructType:
    """Schema of the partials of `measures` (see `skyledger.operators.rollups`) per `key`."""
    sums = [(f"_s_{m}", T.DoubleType(), f"_c_{m}", T.LongType()) for m in measures]
    return T.StructType([key, T.StructField("_n", T.LongType()), *(T.StructField(*pair) for s in sums for pair in (s[:2], s[2:]))])
