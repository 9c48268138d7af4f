"""Rollups: daily and monthly means and the tie-aware mode.

Every rollup of the cleaned observations is derived from one compact table of
*partials*: per group key (for example local date) and precipitation value,
the row count and, per measure, the sum and count of present values. The
cleaned rows are aggregated once into partials; daily, monthly, year-month
and mode rollups then combine partials, which are tiny next to the rows. A mean
combined as total sum over total count equals the null-skipping mean over rows,
so monthly means stay means over observations, not over daily means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import MISSING_TOKENS, avg_name, wind_strength

VOTE = "_vote"
ROW_COUNT = "_n"


def _sum(m: str) -> str:
    return f"_s_{m}"


def _cnt(m: str) -> str:
    return f"_c_{m}"


def vote_value(col: Column, tokens=MISSING_TOKENS) -> Column:
    """The exact text of a value that takes part in a mode; null and missing tokens do not vote."""
    return F.when(~col.isin(*tokens), col)


def partials(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], vote_col: str | None = "precip_type"
) -> DataFrame:
    """Aggregate rows to (keys, vote) with the row count and per-measure sum and count."""
    group = list(keys)
    df = rows
    if vote_col is not None:
        df = df.withColumn(VOTE, vote_value(F.col(vote_col)))
        group = group + [VOTE]
    aggs = [F.count(F.lit(1)).alias(ROW_COUNT)]
    for m in measures:
        aggs += [F.sum(m).alias(_sum(m)), F.count(m).alias(_cnt(m))]
    return df.groupBy(*group).agg(*aggs)


def combine_means(parts: DataFrame, keys: Sequence[str], measures: Sequence[str], with_mode: bool) -> DataFrame:
    """Roll partials up to `keys`: null-skipping means, and optionally the tie-aware mode.

    The mode is the vote held by the most rows when exactly one vote reaches
    that count; a shared top count or no vote at all gives null. Ties are
    found in one aggregate: the greatest (count, vote) and the least
    (-count, vote) name the same vote exactly when the top is unique.
    """
    aggs = [F.sum(ROW_COUNT).alias(ROW_COUNT)]
    for m in measures:
        aggs += [F.sum(_sum(m)).alias(_sum(m)), F.sum(_cnt(m)).alias(_cnt(m))]
    if with_mode:
        # Votes are counted per key first; the partials may be finer than the key (days within a month).
        parts = parts.groupBy(*keys, VOTE).agg(*aggs)
        voted = F.col(VOTE).isNotNull()
        aggs += [
            F.max(F.when(voted, F.struct(F.col(ROW_COUNT).alias("n"), F.col(VOTE).alias("v")))).alias("_hi"),
            F.min(F.when(voted, F.struct((-F.col(ROW_COUNT)).alias("n"), F.col(VOTE).alias("v")))).alias("_lo"),
        ]
    out = parts.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for m in measures:
        cols.append(F.when(F.col(_cnt(m)) > 0, F.col(_sum(m)) / F.col(_cnt(m))).alias(avg_name(m)))
    if with_mode:
        cols.append(F.when(F.col("_hi.v") == F.col("_lo.v"), F.col("_hi.v")).alias("mode"))
        cols.append(F.coalesce(F.col("_hi.n"), F.lit(0)).cast("long").alias("top_count"))
    cols.append(F.col(ROW_COUNT).alias("row_count"))
    return out.select(*cols)


def daily_table(
    parts: DataFrame,
    measures: Sequence[str],
    date_col: str = "local_date",
    extra_keys: Sequence[str] = (),
    wind_measure: str = "wind_speed_kmh",
) -> DataFrame:
    """One row per (extra keys, date) with the means of `measures` and the wind class."""
    rolled = combine_means(parts, [*extra_keys, date_col], measures, with_mode=False)
    return rolled.select(
        *extra_keys,
        F.col(date_col).alias("formatted_date"),
        *[avg_name(m) for m in measures],
        wind_strength(F.col(avg_name(wind_measure))).alias("wind_strength"),
    )


def monthly_table(
    parts: DataFrame,
    measures: Sequence[str],
    date_col: str = "local_date",
    extra_keys: Sequence[str] = (),
    by_year: bool = False,
    mode_name: str = "mode_precip_type",
) -> DataFrame:
    """One row per (extra keys, [year,] month of year) with means over rows and the mode."""
    time_keys = {"month": F.month(date_col)}
    if by_year:
        time_keys = {"year": F.year(date_col), **time_keys}
    keyed = parts.withColumns(time_keys)
    keys = [*extra_keys, *time_keys]
    rolled = combine_means(keyed, keys, measures, with_mode=True)
    return rolled.select(*keys, *[avg_name(m) for m in measures], F.col("mode").alias(mode_name))


def mode_table(
    parts: DataFrame, keys: Sequence[str], mode_name: str, key_exprs: dict[str, Column] | None = None
) -> DataFrame:
    """Tie-aware mode with its top count, per key."""
    if key_exprs:
        parts = parts.withColumns(key_exprs)
    rolled = combine_means(parts, keys, (), with_mode=True)
    return rolled.select(*keys, F.col("mode").alias(mode_name), "top_count")


def tie_aware_mode(rows: DataFrame, keys: Sequence[str], value_col: str, mode_name: str, tokens=()) -> DataFrame:
    """Most frequent exact value of `value_col` per key, null on a shared top count.

    Nulls (and the given tokens) do not vote; top_count is 0 when nothing votes.
    """
    df = rows.withColumn(VOTE, vote_value(F.col(value_col), tokens) if tokens else F.col(value_col))
    parts = df.groupBy(*keys, VOTE).agg(F.count(F.lit(1)).alias(ROW_COUNT))
    return mode_table(parts, keys, mode_name)
