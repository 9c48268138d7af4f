"""The month-fill daily table, kept current while readings arrive in batches.

The batch job fills gaps first and de-duplicates afterwards, and a fill value changes
with every batch. So distinct rows are kept in two kinds. Complete rows never change:
they only add to running totals per date. Rows with a gap are kept as rows, and are
filled and de-duplicated anew at each refresh. A filled row can equal a complete one
only if both agree in all columns that are never filled; these few complete rows, the
relatives, are kept apart as well, so that a refresh never reads all history.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.timestamps import STATUS_OK
from skyledger.functions.weather import MEASURES, MONTH_FILL_MEASURES
from skyledger.operators.cleaning import FILL_PREFIX, impute_means
from skyledger.operators.rollups import combine_means, daily_table, partials
from skyledger.operators.totals import fold_totals, latest_totals, totals_schema, versions
from skyledger.plans.observations import PARSE_COLUMNS, parse_observations, write_parsed
from skyledger.sources import sinks

DAY_TOTALS = totals_schema(T.StructField("local_date", T.DateType()), MEASURES)
FILL_TOTALS = totals_schema(T.StructField("month", T.IntegerType()), MONTH_FILL_MEASURES)


def year_month(day: str) -> Column:
    """The calendar month of a date column, as text."""
    return F.date_format(F.col(day), "yyyy-MM").alias("year_month")


def _equal(columns: list[str]) -> Column:
    """Whether `a` and `b` agree in all columns, null being equal to null."""
    return reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns])


class MaintainedDays:
    """State under `root`, one folder per batch and kind, so that a batch that is added again replaces its own.

    `parsed` holds the batch itself, with unreadable times apart, `rows` the distinct rows
    first seen in it, `relatives` the complete rows that a filled row may equal, and `fill_totals`
    and `day_totals` the running totals up to it. A batch costs its own size and that of
    the calendar months it touches.
    """

    def __init__(self, spark: SparkSession, root: str, time_col: str = "observed_at"):
        self.spark, self.root, self.time_col = spark, root, time_col

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def add(self, raw: DataFrame, batch: int) -> None:
        """Take in the raw readings of batch number `batch`; earlier batches have lower numbers."""
        parsed = write_parsed(parse_observations(raw, self.time_col), self._p("parsed", f"v={batch}"))
        readable = parsed.where(F.col("status") == STATUS_OK)
        fold_totals(partials(readable, ["month"], MONTH_FILL_MEASURES, vote_col=None), self._p("fill_totals"), batch, ["month"], FILL_TOTALS)

        columns = ["local_date", *(c for c in parsed.columns if c not in PARSE_COLUMNS and c != self.time_col)]
        gap = F.exists(F.array(*MONTH_FILL_MEASURES), lambda value: value.isNull())
        arrived = readable.select(*columns).distinct().select(*columns, gap.alias("gap"), year_month("local_date"))
        # At most one row per calendar month of the record, so it is broadcast.
        touched = F.broadcast(arrived.select("year_month").distinct())
        before = self._rows(arrived.schema, batch - 1).join(touched, "year_month", "left_semi")
        path = self._p("rows", f"batch={batch}")
        new = arrived.alias("a").join(before.alias("b"), _equal(["year_month", *columns]), "left_anti")
        new.write.mode("overwrite").partitionBy("gap", "year_month").parquet(path)
        new = self.spark.read.schema(arrived.schema).parquet(path)
        fold_totals(partials(new.where("not gap"), ["local_date"], MEASURES, vote_col=None), self._p("day_totals"), batch, ["local_date"], DAY_TOTALS)

        known = before.select(new.columns).union(new)
        never_filled = [c for c in columns if c not in MONTH_FILL_MEASURES]
        relatives = known.where("not gap").alias("a").join(known.where("gap").alias("b"), _equal(["year_month", *never_filled]), "left_semi")
        relatives.select(*columns).write.mode("overwrite").parquet(self._p("relatives", f"v={batch}"))

    def _rows(self, schema: T.StructType, last: int) -> DataFrame:
        """Distinct rows of all batches up to `last`."""
        if not sinks.path_exists(self.spark, self._p("rows")):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])).parquet(self._p("rows"))
        return stored.where(F.col("batch") <= last).select(schema.fieldNames())

    def daily(self) -> DataFrame:
        """The daily table over all batches taken in so far; there must be one."""
        last = versions(self.spark, self._p("relatives"))[-1]
        relatives = self.spark.read.parquet(*(self._p("relatives", f"v={v}") for v in versions(self.spark, self._p("relatives"))))
        extra = [T.StructField("gap", T.BooleanType()), T.StructField("year_month", T.StringType())]
        gaps = self._rows(T.StructType([*relatives.schema.fields, *extra]), last).where("gap").withColumn("month", F.month("local_date"))
        means = combine_means(latest_totals(self.spark, self._p("fill_totals"), FILL_TOTALS), ["month"], MONTH_FILL_MEASURES, with_mode=False)
        means = means.select("month", *(F.col(f"avg_{m}").alias(FILL_PREFIX + m) for m in MONTH_FILL_MEASURES))
        filled = impute_means(gaps, MONTH_FILL_MEASURES, ["month"], means=means, bounded_groups=True).select(relatives.columns).distinct()
        filled = filled.alias("a").join(relatives.alias("b"), _equal(relatives.columns), "left_anti")
        totals = latest_totals(self.spark, self._p("day_totals"), DAY_TOTALS)
        return daily_table(totals.unionByName(partials(filled, ["local_date"], MEASURES, vote_col=None)), MEASURES)
