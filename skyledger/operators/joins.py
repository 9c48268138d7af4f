"""Lookup joins that stay safe when the lookup side is large or a key is hot.

A lookup join attaches a small table of per-key values (fill means, station
attributes) to a big table of rows. Two things go wrong at scale:

* broadcasting a lookup side whose size grows with the data, and
* shuffling the big side by a key that holds a large share of all rows,
  which leaves one task with most of the input.

`lookup_join` broadcasts only after counting the lookup side against a limit.
Beyond the limit it shuffles, and splits every hot key over several salt
buckets: the big side's rows of a hot key are spread by a hash of the row, and
the lookup rows of that key are repeated once per bucket. Only keys that hold
more than `rows_per_task` rows are salted, so the number of repeated lookup rows
is bounded by the big side's row count divided by `rows_per_task`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_ROWS_PER_TASK = 2_000_000
# Session settings that override the defaults on a cluster.
BROADCAST_ROWS_KEY = "skyledger.lookup.broadcastRows"
ROWS_PER_TASK_KEY = "skyledger.lookup.rowsPerTask"

_SALTS = "_lookup_salts"
_SALT = "_lookup_salt"


def broadcast_if_small(small: DataFrame, max_rows: int) -> DataFrame | None:
    """The lookup side marked for broadcast when it holds at most `max_rows` rows, else None."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return None


def hot_keys(key_counts: DataFrame, keys: Sequence[str], count_col: str, rows_per_task: int) -> DataFrame:
    """Keys holding more than `rows_per_task` rows, with the number of salt buckets each needs.

    The result has at most total_rows / rows_per_task rows, which is the bound
    that lets it be broadcast.
    """
    return key_counts.where(F.col(count_col) > rows_per_task).select(
        *keys, F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias(_SALTS)
    )


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "left",
    key_counts: DataFrame | None = None,
    count_col: str = "count",
    broadcast_rows: int | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join per-key values of `small` (unique on `keys`) onto every row of `big`.

    `key_counts` gives the big side's row count per key (column `count_col`);
    when omitted it is computed with a partial aggregation of `big`. The two
    thresholds default to the session settings `skyledger.lookup.broadcastRows`
    and `skyledger.lookup.rowsPerTask`.
    """
    conf = big.sparkSession.conf
    if broadcast_rows is None:
        broadcast_rows = int(conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))
    if rows_per_task is None:
        rows_per_task = int(conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    keys = list(keys)
    small_b = broadcast_if_small(small, broadcast_rows)
    if small_b is not None:
        return big.join(small_b, keys, how)

    if key_counts is None:
        key_counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    hot = F.broadcast(hot_keys(key_counts, keys, count_col, rows_per_task))
    salts = F.coalesce(F.col(_SALTS), F.lit(1))
    big_s = big.join(hot, keys, "left").withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), salts.cast("long")).cast("int")
    )
    small_s = small.join(hot, keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salts - 1))
    )
    joined = big_s.drop(_SALTS).join(small_s.drop(_SALTS), keys + [_SALT], how)
    return joined.drop(_SALT)
