"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import run_folder
from skyledger.sources.tables import read_table

T = TypeVar("T")

# Words are separated by runs of these six white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, base_dir, "documents")


# The tables that `stored_alone` removes once its result is written.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)

# Removes the shuffle files of a query when it ends, instead of when the driver next collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared work folder and read back, so later steps never recompute it.

    What it was computed from takes no more disk space afterwards.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, "stored")
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        # A query takes the setting over when it is defined.
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame]) -> DataFrame:
    """`build()`, stored; the tables that `build` itself stored are removed, so nothing else may read them."""
    passing: list[str] = []
    before = _PASSING.set(passing)
    try:
        df = build()
    finally:
        _PASSING.reset(before)
    result = stored(df)
    jvm = df.sparkSession.sparkContext._jvm
    for path in map(jvm.org.apache.hadoop.fs.Path, passing):
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so that a task holds the results for a few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


_KEPT: dict[tuple[Callable, str], object] = {}


def kept_by_worker(make: Callable[[str], T], path: str) -> T:
    """`make(path)`, which a worker process keeps between tasks until it makes another such value."""
    if (make, path) not in _KEPT:
        _KEPT.clear()
        _KEPT[make, path] = make(path)
    return _KEPT[make, path]


def free_kept() -> None:
    """Frees what this worker process keeps, for tasks that need the memory for something else."""
    _KEPT.clear()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    Spark inlines column expressions, so an array used inside a lambda would be
    rebuilt for each element; binding it as a lambda variable prevents that.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")
