"""Structured Streaming jobs over arriving observation files and deliveries.

All jobs read a folder of Parquet files as a file stream and keep progress in a
checkpoint folder, so a stopped job restarts where it left off. Outputs that
are not plain appends go through `foreachBatch`, which writes each micro-batch
under `epoch=<id>`: a re-run of the same epoch after a failure replaces its own
folder, so every batch takes effect exactly once. No watermark is set: rows
arriving late by any amount still count, and the state that needs to remember
(the de-duplication keys) lives in Spark's state store.

Each micro-batch of the maintained daily table goes into the state that
`skyledger.plans.maintained` keeps, from which the small table is recomputed.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.timestamps import STATUS_OK
from skyledger.operators.quality import seasonal_outliers
from skyledger.plans.maintained import MaintainedDays
from skyledger.plans.observations import parse_observations
from skyledger.sources import sinks
from skyledger.sources.deliveries import decode_deliveries, observation_rows, quarantine


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A Parquet file stream of `source_dir`, `files_per_batch` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _epoch_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch_id}"))

    return write


def _read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ---- de-duplication ---------------------------------------------------------


def run_stream_dedupe(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Emit each distinct row once, however late its repeat arrives (keys kept in the state store)."""
    # Adding zero turns -0.0 into 0.0: the state store compares bytes, and equal numbers must be equal there.
    doubles = {name: F.col(name) + F.lit(0.0) for name, kind in stream.dtypes if kind == "double"}
    _run(stream.withColumns(doubles).dropDuplicates().writeStream.format("parquet").option("path", out_dir), checkpoint)


# ---- per-station hourly counts ----------------------------------------------


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("local_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def run_station_hourly_counts(stream: DataFrame, root: str) -> None:
    """Running reading counts per station, local date and hour; each batch writes the keys it updated."""
    parsed = parse_observations(stream).where(F.col("status") == STATUS_OK)
    counts = parsed.groupBy("station_code", "local_date", F.hour("local_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(os.path.join(root, "updates")))
    _run(writer, os.path.join(root, "checkpoint"))


def station_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Latest count per key: counts only grow, so the largest update is the current one."""
    updates = _read_epochs(spark, os.path.join(root, "updates"), HOURLY_SCHEMA)
    return updates.groupBy("station_code", "local_date", "hour").agg(F.max("row_count").alias("row_count"))


# ---- maintained daily table and outlier alerts ------------------------------


class StreamingDailyWeather:
    """The month-fill daily table and its seasonal-outlier alerts, kept current from a reading stream."""

    def __init__(self, spark: SparkSession, root: str, time_col: str = "observed_at"):
        self.spark = spark
        self.root = root
        self.days = MaintainedDays(spark, os.path.join(root, "state"), time_col)

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def run(self, stream: DataFrame) -> None:
        """Run the stream to the end of the available input, renewing both tables after every micro-batch."""

        def per_batch(batch: DataFrame, epoch_id: int) -> None:
            self.days.add(batch, epoch_id)
            self.refresh()

        _run(stream.writeStream.foreachBatch(per_batch), self._p("checkpoint"))

    def refresh(self) -> None:
        """Rewrite the maintained daily table and the alert table (alerts no longer valid disappear)."""
        self.days.daily().write.mode("overwrite").parquet(self._p("tables", "daily_weather"))
        alerts = seasonal_outliers(self.table("daily_weather")).select("formatted_date", "avg_temperature_c", "month")
        alerts.write.mode("overwrite").parquet(self._p("tables", "outlier_alerts"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._p("tables", name))


# ---- delivery ingest --------------------------------------------------------


def run_delivery_stream(stream: DataFrame, root: str) -> None:
    """Decode each micro-batch of deliveries; rows and quarantine are written per epoch, exactly once."""

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        decoded_dir = os.path.join(root, "decoded", f"epoch={epoch_id}")
        decode_deliveries(batch).write.mode("overwrite").parquet(decoded_dir)
        decoded = batch.sparkSession.read.parquet(decoded_dir)
        observation_rows(decoded).write.mode("overwrite").parquet(os.path.join(root, "observations", f"epoch={epoch_id}"))
        quarantine(decoded).write.mode("overwrite").parquet(os.path.join(root, "quarantine", f"epoch={epoch_id}"))

    _run(stream.writeStream.foreachBatch(per_batch), os.path.join(root, "checkpoint"))


def stream_output(spark: SparkSession, root: str, name: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(os.path.join(root, name)).select(*columns)
