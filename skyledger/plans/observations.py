"""From raw observation lines to cleaned observations and their partials.

The order of steps is part of the result: parse, keep rows by parse status,
fill gaps (means taken before de-duplication, so repeats weigh on them), cut
time to the local date, de-duplicate over every remaining column, and only
then group. Two fill policies exist:

* month-of-year mean fill: rows with a missing or unreadable time are dropped
  first, five measures are filled with the mean of their month of year over
  all years (optionally per station as well);
* whole-table mean fill: only unreadable times are dropped, three measures are
  filled with whole-table means that include rows without a date, and rows
  without a date are left out after de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timestamps import (
    STATUS_MISSING,
    STATUS_OK,
    with_parsed_time,
)
from skyledger.functions.weather import (
    GLOBAL_FILL_MEASURES,
    MEASURES,
    MONTH_FILL_MEASURES,
)
from skyledger.operators.cleaning import dedupe_rows, impute_means, normalize_measures
from skyledger.operators.rollups import partials

PARSE_COLUMNS = ("status", "local_ts", "local_date", "month", "utc_offset")


@dataclass(frozen=True)
class FillPolicy:
    """How gaps in the measures are filled before de-duplication."""

    name: str
    measures: tuple[str, ...]
    kept_statuses: tuple[str, ...]
    by_month: bool


MONTH_MEAN_FILL = FillPolicy("month_mean", MONTH_FILL_MEASURES, (STATUS_OK,), True)
GLOBAL_MEAN_FILL = FillPolicy("global_mean", GLOBAL_FILL_MEASURES, (STATUS_OK, STATUS_MISSING), False)


def parse_observations(raw: DataFrame, time_col: str = "observed_at", measures=MEASURES) -> DataFrame:
    """Raw rows with parse status, local time, date, month and offset; NaN measures become null."""
    return normalize_measures(with_parsed_time(raw, time_col), measures)


def write_parsed(parsed: DataFrame, path: str) -> DataFrame:
    """Write parsed rows under `path` and read them back, so that no later step parses them again.

    Each parse status has a folder of its own; that of unreadable times is the quarantine.
    """
    parsed.write.mode("overwrite").partitionBy("status").parquet(path)
    return parsed.sparkSession.read.schema(parsed.schema).parquet(path).select(parsed.columns)


def fill_input(parsed: DataFrame, policy: FillPolicy) -> DataFrame:
    """Rows that enter the fill under `policy`."""
    return parsed.where(F.col("status").isin(*policy.kept_statuses))


def filled_observations(
    parsed: DataFrame, policy: FillPolicy, station_col: str | None = None, time_col: str = "observed_at"
) -> DataFrame:
    """Rows kept by `policy` with their gaps filled, observation time cut to `local_date`.

    With `station_col`, fill groups are per station and month of year. The
    returned columns are `local_date` followed by every raw column but the time text.
    """
    rows = fill_input(parsed, policy)
    if policy.by_month:
        if station_col:
            filled = impute_means(rows, policy.measures, by=[station_col, "month"])
        else:
            # At most twelve groups, so the means are broadcast without a size check.
            filled = impute_means(rows, policy.measures, by=["month"], bounded_groups=True)
    else:
        filled = impute_means(rows, policy.measures)
    keep = [c for c in parsed.columns if c not in PARSE_COLUMNS and c != time_col]
    return filled.select("local_date", *keep)


def cleaned_observations(
    parsed: DataFrame, policy: FillPolicy, station_col: str | None = None, time_col: str = "observed_at"
) -> DataFrame:
    """Filled rows, de-duplicated over local date and every other column, all with a local date."""
    deduped = dedupe_rows(filled_observations(parsed, policy, station_col, time_col))
    return deduped.where(F.col("local_date").isNotNull())


def observation_partials(
    cleaned: DataFrame, station_col: str | None = None, measures: Sequence[str] = MEASURES, by_vote: bool = True
) -> DataFrame:
    """Per (station,) local date (and precipitation vote): row count and measure sums and counts.

    Without `by_vote` the partials serve only means, one row per date.
    """
    keys = ([station_col] if station_col else []) + ["local_date"]
    return partials(cleaned, keys, measures, vote_col="precip_type" if by_vote else None)
