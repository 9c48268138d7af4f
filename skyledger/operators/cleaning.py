"""Cleaning: missing-value fills and de-duplication.

Both fills are an aggregate followed by a lookup, never a window: a window
partitioned by month would push the whole input through at most twelve tasks,
while an aggregate shuffles only partial sums and the lookup is map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import nan_to_null
from skyledger.operators.joins import lookup_join
from skyledger.session import work_root

FILL_PREFIX = "_fill_"
ROWS = "_rows"


def normalize_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Turn NaN into null in the given double columns, so that every mean skips it."""
    return df.withColumns({m: nan_to_null(F.col(m)) for m in measures})


def fill_means(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Null-skipping mean of each measure per group (or over the whole table when `by` is empty).

    Also returns `_rows`, the group's row count, which sizes hot groups for the lookup.
    Repeated rows count as often as they occur.
    """
    aggs = [F.avg(m).alias(FILL_PREFIX + m) for m in measures] + [F.count(F.lit(1)).alias(ROWS)]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def impute_means(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    *,
    means: DataFrame | None = None,
    bounded_groups: bool = False,
) -> DataFrame:
    """Replace nulls in `measures` with their group mean; present values stay as they are.

    With no `by` the mean is over the whole table: a one-row broadcast.
    With `bounded_groups` the caller guarantees the group count is small and
    fixed (months of the year), so the means are broadcast without a check.
    Otherwise the means go through `lookup_join`, which checks their size and
    salts hot groups.
    """
    if means is None:
        means = fill_means(df, measures, by)
    if not by:
        joined = df.crossJoin(F.broadcast(means.drop(ROWS)))
    elif bounded_groups:
        joined = df.join(F.broadcast(means.drop(ROWS)), list(by), "left")
    else:
        # The means are counted for the size check and then joined: checkpointing computes
        # them once and keeps them on the shared file system rather than in executor memory.
        work_root(df.sparkSession)
        means = means.checkpoint()
        joined = lookup_join(df, means.drop(ROWS), list(by), key_counts=means, count_col=ROWS)
    filled = joined.withColumns(
        {m: F.coalesce(F.col(m), F.col(FILL_PREFIX + m)) for m in measures}
    )
    return filled.select(*df.columns)


def dedupe_with_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct combination of all columns, with how many rows it stands for.

    Null equals null, and Spark's grouping treats doubles by value. The shuffle
    key is the whole row, so no single column's skew concentrates the work.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column count once."""
    return df.dropDuplicates()
