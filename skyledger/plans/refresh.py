"""The scheduled job: transform, stage, validate, set outliers aside, publish.

Write-audit-publish: both rollups of a run are written beside those of earlier
runs, the blocking rules are checked on the written data, and only then does the
run become the one that the published tables show, so what is published is
exactly what was audited. A failed check raises before any table changes. The
raw rows are parsed once, into a staging folder. They are de-duplicated and
aggregated once into partials, from which both rollups are made.

Both catalog tables follow one record of released runs (see
`skyledger.sources.sinks.PublishedTables`), so a stop at any point leaves them on
the same run. Staging folders can be cleared once their run has ended.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.timestamps import with_parsed_time
from skyledger.functions.weather import MEASURES, MONTHLY_MEASURES, avg_name
from skyledger.operators.quality import (
    ValidationError,
    first_blocking_failure,
    seasonal_outliers,
    validation_report,
    weather_rules,
)
from skyledger.operators.rollups import daily_table, monthly_table
from skyledger.plans.observations import GLOBAL_MEAN_FILL, MONTH_MEAN_FILL, FillPolicy
from skyledger.plans.weather_tables import WeatherTables
from skyledger.session import run_folder, work_root
from skyledger.sources import sinks
from skyledger.sources.tables import read_readings, read_table

logger = logging.getLogger(__name__)

DAILY_SCHEMA = T.StructType(
    [T.StructField("formatted_date", T.DateType())]
    + [T.StructField(avg_name(m), T.DoubleType()) for m in MEASURES]
    + [T.StructField("wind_strength", T.StringType())]
)
MONTHLY_SCHEMA = T.StructType(
    [T.StructField("month", T.IntegerType())]
    + [T.StructField(avg_name(m), T.DoubleType()) for m in MONTHLY_MEASURES]
    + [T.StructField("mode_precip_type", T.StringType())]
)
OUTLIER_SCHEMA = T.StructType(DAILY_SCHEMA.fields + [T.StructField("month", T.IntegerType())])

TABLES = ("daily_weather", "monthly_weather")
OUTLIER_PREFIX = "outliers_daily_weather"
WARN = "warn"
FAIL = "fail"


@dataclass
class RefreshResult:
    """What one run computed and did."""

    daily_rows: int
    monthly_rows: int
    outlier_rows: int
    published: bool
    outliers_written: bool
    quarantined_rows: int
    failure: str | None = None
    report: list = field(default_factory=list)
    daily: DataFrame | None = None
    monthly: DataFrame | None = None

    def summary(self, spark: SparkSession, strict: bool) -> DataFrame:
        rows = [
            ("daily_weather", self.daily_rows, self.published),
            ("monthly_weather", self.monthly_rows, self.published),
            ("outliers", self.outlier_rows, False if strict else self.outliers_written),
        ]
        return spark.createDataFrame(rows, "output string, row_count bigint, published boolean")


@dataclass
class StagedTables:
    """Rollups of one run, written where they will be published and read back from there."""

    daily: DataFrame
    monthly: DataFrame
    quarantined_rows: int
    tables: sinks.PublishedTables
    run: str

    def publish(self) -> None:
        """Show this run in both catalog tables, in one step."""
        self.tables.release(self.run, TABLES)


def rollups(tables: WeatherTables, staging: str) -> tuple[DataFrame, DataFrame]:
    """The daily and the monthly table, from partials that are written under `staging` first."""
    path = os.path.join(staging, "partials")
    tables.partials.write.parquet(path)
    parts = tables.raw.sparkSession.read.parquet(path)
    daily = daily_table(parts, MEASURES).select(*DAILY_SCHEMA.fieldNames())
    return daily, monthly_table(parts, MONTHLY_MEASURES).select(*MONTHLY_SCHEMA.fieldNames())


def new_run(root: str) -> tuple[str, str]:
    """Name and staging folder of a new run."""
    run = f"run-{uuid.uuid4().hex}"
    return run, os.path.join(root, "staging", run)


def stage_tables(tables: WeatherTables, root: str, database: str) -> StagedTables:
    """Parse the raw rows once, then write partials, quarantined rows and both rollups of a new run."""
    run, staging = new_run(root)
    published = sinks.PublishedTables(tables.raw.sparkSession, root, database)
    quarantined = tables.stage(staging)
    daily, monthly = rollups(tables, staging)
    daily = published.write(daily, "daily_weather", run, "formatted_date")
    monthly = published.write(monthly, "monthly_weather", run, "month")
    return StagedTables(daily, monthly, quarantined, published, run)


def save_outliers(daily: DataFrame, root: str, run_date: dt.date | None = None) -> bool:
    """Write seasonal outliers to the set of the run date and warn, or log that there are none."""
    path = os.path.join(root, sinks.dated_name(OUTLIER_PREFIX, run_date or dt.date.today()))
    written = sinks.write_if_any(seasonal_outliers(daily), path)
    if written:
        warnings.warn(f"seasonal outlier days saved to {path}", stacklevel=3)
    else:
        logger.info("no seasonal outliers")
    return written


def run_refresh(
    raw: DataFrame,
    root: str,
    *,
    policy: FillPolicy = MONTH_MEAN_FILL,
    outlier_policy: str = WARN,
    run_date: dt.date | None = None,
    database: str = "weather",
    sample_size: int = 10,
) -> RefreshResult:
    """One full run over raw observation rows; output lives under `root`.

    Raises ValidationError when a blocking rule fails (and, with the fail
    policy, when seasonal outliers or unreadable times exist); nothing is published then.
    """
    staged = stage_tables(WeatherTables(raw, policy), root, database)

    report = validation_report(staged.daily, staged.monthly).collect()
    rules = weather_rules()
    counts = {"daily": staged.daily.count(), "monthly": staged.monthly.count()}
    outliers = seasonal_outliers(staged.daily)
    outlier_rows = next(r["violations"] for r in report if r["rule"] == "seasonal_band")
    result = RefreshResult(counts["daily"], counts["monthly"], outlier_rows, False, False, staged.quarantined_rows,
                           report=report, daily=staged.daily, monthly=staged.monthly)

    failed = first_blocking_failure(report, rules)
    if failed is not None:
        result.failure = f"{failed['table_name']}.{failed['column_name']} {failed['rule']}: {failed['violations']}"
        raise ValidationError(result.failure, result)
    if staged.quarantined_rows and outlier_policy == FAIL:
        result.failure = f"observed_at: {staged.quarantined_rows} rows with an unreadable time"
        raise ValidationError(result.failure, result)
    if outlier_rows and outlier_policy == FAIL:
        sample = [str(r["formatted_date"]) for r in outliers.orderBy("formatted_date").limit(sample_size).collect()]
        result.failure = f"seasonal_band: {outlier_rows} days outside their month's band, e.g. {sample}"
        raise ValidationError(result.failure, result)
    result.outliers_written = save_outliers(staged.daily, root, run_date)
    staged.publish()
    result.published = True
    return result


def try_refresh(raw: DataFrame, root: str, **settings) -> RefreshResult:
    """`run_refresh`, giving the result also when a check stops the publishing; `failure` then names the rule."""
    try:
        return run_refresh(raw, root, **settings)
    except ValidationError as failure:
        logger.warning("not published: %s", failure.args[0])
        return failure.args[1]


def _run_summary(spark: SparkSession, base_dir: str, policy: FillPolicy, outlier_policy: str) -> DataFrame:
    root = os.path.join(work_root(spark), "refresh", policy.name)
    result = try_refresh(read_readings(spark, base_dir), root, policy=policy, outlier_policy=outlier_policy,
                         database=f"weather_{policy.name}")
    return result.summary(spark, strict=outlier_policy == FAIL)


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The month-fill job with the warn policy: outliers are saved aside and published tables include them."""
    return _run_summary(spark, base_dir, MONTH_MEAN_FILL, WARN)


def full_refresh_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole-table fill job with the fail policy: any seasonal outlier fails the run."""
    return _run_summary(spark, base_dir, GLOBAL_MEAN_FILL, FAIL)


# ---- single steps of the job -----------------------------------------------


def export_outliers(daily: DataFrame, root: str, run_date: dt.date) -> DataFrame | None:
    """Write seasonal outliers to the dated set under `root` when there are any; the set read back, or None."""
    path = os.path.join(root, sinks.dated_name(OUTLIER_PREFIX, run_date))
    if not sinks.write_if_any(seasonal_outliers(daily).select(*OUTLIER_SCHEMA.fieldNames()), path):
        return None
    return sinks.read_csv_by_header(daily.sparkSession, path, OUTLIER_SCHEMA)


def outlier_export(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The dated outlier set of the month-fill daily table, as read back; empty when nothing was written."""
    root = os.path.join(work_root(spark), "outlier_export", uuid.uuid4().hex)
    daily = WeatherTables(read_readings(spark, base_dir)).daily
    out = export_outliers(daily, root, run_date or dt.date.today())
    if out is None:
        return spark.createDataFrame([], OUTLIER_SCHEMA)
    return out


def _load(spark: SparkSession, base_dir: str, database: str) -> None:
    root = os.path.join(work_root(spark), "load", database)
    stage_tables(WeatherTables(read_readings(spark, base_dir)), root, database).publish()


def table_replace_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load both rollups twice in a row; the published daily table holds one copy of the latest output."""
    database = "weather_reload"
    _load(spark, base_dir, database)
    _load(spark, base_dir, database)
    return spark.table(f"{database}.daily_weather")


def table_scan_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """After a load, the published monthly table read back with plain SQL."""
    database = "weather_scan"
    _load(spark, base_dir, database)
    return spark.sql(f"SELECT * FROM {database}.monthly_weather")


def csv_roundtrip(tables: WeatherTables, root: str) -> tuple[DataFrame, DataFrame]:
    """Both rollups written as headed CSV under `root`, and read back by header name with the declared schemas."""
    back = []
    for name, table, schema in (("daily_weather", tables.daily, DAILY_SCHEMA), ("monthly_weather", tables.monthly, MONTHLY_SCHEMA)):
        path = os.path.join(root, name)
        sinks.write_csv(table.select(*schema.fieldNames()), path)
        back.append(sinks.read_csv_by_header(tables.raw.sparkSession, path, schema))
    return back[0], back[1]


def staged_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table after a round trip through headed CSV, which the monthly table makes as well."""
    tables = WeatherTables(read_readings(spark, base_dir), shared=True)
    daily, monthly = csv_roundtrip(tables, run_folder(spark, "staged_roundtrip"))
    logger.info("read back %d months", monthly.count())
    return daily


def write_observations_store(raw: DataFrame, path: str) -> None:
    """Write parsed raw rows partitioned by local year and month; unreadable rows go to the null partition."""
    parsed = with_parsed_time(raw).drop("month", "utc_offset")
    keyed = parsed.withColumns({"year": F.year("local_date"), "month": F.month("local_date")})
    sinks.write_partitioned(keyed, path, ["year", "month"])


def observations_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the partitioned store twice (a rerun replaces partitions) and count rows per partition."""
    path = os.path.join(work_root(spark), "observations_store", uuid.uuid4().hex)
    # Read as stored: rows arrive roughly in time order, so each task touches few month
    # partitions and writes few files; spreading the scan would scatter every month over every task.
    raw = read_table(spark, base_dir, "readings")
    write_observations_store(raw, path)
    write_observations_store(raw, path)
    store = spark.read.parquet(path)
    return store.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
