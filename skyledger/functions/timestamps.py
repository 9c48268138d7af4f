"""Observation-time parsing as native column expressions.

Observation times arrive as text with a UTC offset that flips between seasons
(`2011-07-02 14:00:00.000 +0200`, `2011-01-02T14:00:00+01:00`, `...Z`, or a bare
date). The published tables keep local wall-clock time, so the offset is read
and reported but never applied. Everything here is a Catalyst expression: no
Python runs per row, and the session time zone never enters, because values are
built as `timestamp_ntz` from their parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import MISSING_TOKENS

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_UNPARSEABLE = "unparseable"

# Date, then optionally a space or T with HH:MM[:SS[.fraction]], then an optional
# space and a zone: Z, +HH:MM, -HH:MM, +HHMM or -HHMM. Group 1 is the local date
# and time, group 2 the zone.
OBSERVED_AT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)"
    r" ?(Z|[+-]\d{2}:?\d{2})?$"
)
# Characters trimmed around the text (the ASCII white space of regular expressions).
WHITESPACE = " \t\n\r\f\u000b"


def with_parsed_time(df: DataFrame, source: str = "observed_at", tokens=MISSING_TOKENS) -> DataFrame:
    """Add status, local_ts, local_date, month and utc_offset parsed from `source`.

    status is `missing` for null or a missing-value token (exact text), `ok` for
    a valid calendar date and time in the accepted forms, else `unparseable`.
    The other outputs are null unless status is `ok`.

    One anchored pattern both validates the form and splits off the zone; the
    value itself comes from Spark's native cast of the local part, which
    rejects impossible dates and times (30 February, hour 25, second 60). The
    expressions are kept small on purpose: the optimizer pushes filters on
    `status` below this projection and inlines them there.
    """
    raw = F.col(source)
    trimmed = F.btrim(raw, F.lit(WHITESPACE))
    staged = df.withColumns(
        {
            "_tmissing": raw.isNull() | raw.isin(*tokens),
            "_tlocal": F.regexp_extract(trimmed, OBSERVED_AT_PATTERN, 1),
            "_tzone": F.regexp_extract(trimmed, OBSERVED_AT_PATTERN, 2),
        }
    )
    missing = F.col("_tmissing")
    ts = F.when(~missing & (F.col("_tlocal") != ""), F.col("_tlocal").try_cast("timestamp_ntz"))
    staged = staged.withColumn("_tts", ts)
    ts = F.col("_tts")
    ok = ts.isNotNull()
    zone = F.col("_tzone")
    parsed = F.struct(
        F.when(ok, F.lit(STATUS_OK))
        .when(missing, F.lit(STATUS_MISSING))
        .otherwise(F.lit(STATUS_UNPARSEABLE))
        .alias("status"),
        ts.alias("local_ts"),
        F.to_date(ts).alias("local_date"),
        F.month(ts).alias("month"),
        F.when(
            ok,
            F.when(zone == "Z", F.lit("+00:00"))
            .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
            .when(F.length(zone) == 6, zone),
        ).alias("utc_offset"),
    )
    # The results come out of a generator (one row per input row): the optimizer does not
    # push filters on generated columns below it, so a filter on `status` is evaluated after
    # the parse, which runs once per row, instead of being inlined into the scan a second time.
    return staged.select(*df.columns, F.inline(F.array(parsed)))


def offset_minutes(utc_offset: Column) -> Column:
    """Minutes east of UTC of a `+HH:MM` offset."""
    sign = F.when(F.substring(utc_offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return sign * (F.substring(utc_offset, 2, 2).cast("int") * 60 + F.substring(utc_offset, 5, 2).cast("int"))


def utc_instant(local_ts: Column, utc_offset: Column) -> Column:
    """The UTC wall-clock instant of a local time and its offset, still as timestamp_ntz."""
    return F.timestamp_add("MINUTE", -offset_minutes(utc_offset), local_ts)
