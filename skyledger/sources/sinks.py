"""Sinks: headed CSV staging, dated outlier sets, catalog tables and a partitioned store.

Every writer replaces what it owns (overwrite mode, or dynamic partition
overwrite), so a rerun with the same input leaves the same data. Readers of
headed CSV bind columns by header name, never by position.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Quotes are doubled inside quoted text, and nothing is trimmed.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as headed CSV at `path`, replacing an earlier set there.

    Text is kept as it is, with outer spaces, quotes and line breaks.
    """
    df.write.mode("overwrite").options(header=True, **CSV_TEXT).csv(path)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV and bind columns by header name to a declared schema.

    Spark's CSV reader binds a user schema by position, so the header is read
    as text first and each declared column is selected by name and cast.
    A declared column that the header lacks is an error.
    """
    raw = spark.read.options(header=True, multiLine=True, **CSV_TEXT).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dated_name(prefix: str, run_date: dt.date) -> str:
    """`<prefix>_<dd_mm_yyyy>` for a run date."""
    return f"{prefix}_{run_date.strftime('%d_%m_%Y')}"


def write_if_any(df: DataFrame, path: str) -> bool:
    """Write `df` as headed CSV only when it has at least one row; returns whether it wrote."""
    if df.isEmpty():
        return False
    write_csv(df, path)
    return True


class PublishedTables:
    """Catalog tables that change together, from one run to the next.

    Under `root`, `tables/<name>/run=<id>/` holds each run's finished rows and `runs/` the
    runs that were released, in order. Each table is a view of its newest released
    run, so one small file, which Spark's commit puts in place at once, moves all
    tables. Runs that were never released stay unseen.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark, self.root, self.database = spark, root, database

    def write(self, df: DataFrame, name: str, run: str, order: str) -> DataFrame:
        """Write the rows of one run in `order`, and read them back. For tables that one task can hold.

        One ordered file lets a plain LIMIT show the first rows.
        """
        path = os.path.join(self.root, "tables", name, f"run={run}")
        df.repartition(1).sortWithinPartitions(order).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, run: str, names: Sequence[str]) -> None:
        """Show `run` in all tables, creating database and tables if they are new."""
        log = os.path.join(self.root, "runs")
        number = 1
        if path_exists(self.spark, log):
            number += self.spark.read.schema(_RUNS_SCHEMA).parquet(log).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
        self.spark.createDataFrame([(number, run)], _RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        newest = f"(SELECT max(struct(number, run)).run FROM parquet.`{log}`)"
        for name in names:
            rows = f"parquet.`{os.path.join(self.root, 'tables', name)}`"
            # The same text each time, so after the first release this changes nothing.
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * EXCEPT (run) FROM {rows} WHERE run = {newest}")


_RUNS_SCHEMA = "number bigint, run string"


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table's rows with `df` over JDBC, keeping the table's definition.

    `truncate` empties an existing table instead of dropping it, so column types
    and grants set by the database owner survive a reload.
    """
    writer = df.write.mode("overwrite").option("truncate", True)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A database table as a DataFrame."""
    return spark.read.jdbc(url, table, properties=properties or {})


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write `df` partitioned by `partition_cols`, replacing only the partitions it holds.

    Rows are sorted by partition within each task instead of shuffled, so each
    task writes one file per partition it touches and no single task receives a
    whole partition.
    """
    (
        df.sortWithinPartitions(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the Hadoop file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
