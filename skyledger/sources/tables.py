"""Readers for the stored input tables.

Each table is one Parquet data set under a folder; readers select columns by
name, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir`."""
    return os.path.join(base_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer input splits than the cluster has cores over all cores.

    Parquet splits at row-group granularity, so a data set may give only one or
    two tasks for CPU-heavy parsing. Scans with enough splits are returned as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def read_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw observation lines: observed_at text, station, summary, precipitation, measures, arrival time."""
    return spread(read_table(spark, base_dir, "readings"))


def read_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered stations and their attributes."""
    return read_table(spark, base_dir, "stations")


def read_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered observation files: id, name, station, arrival time and raw bytes."""
    return spread(read_table(spark, base_dir, "deliveries"))
