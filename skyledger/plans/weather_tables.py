"""The weather tables and the queries over them, as lazy DataFrame plans.

`WeatherTables` builds every table from one raw observation DataFrame; the
module-level functions take `(spark, base_dir)`, read the stored tables under
`base_dir` and return one result DataFrame each.
"""

from __future__ import annotations

import logging
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.timestamps import STATUS_OK, STATUS_UNPARSEABLE, with_parsed_time
from skyledger.functions.weather import (
    MEASURES,
    MONTHLY_MEASURES,
    avg_name,
    outside_band,
)
from skyledger.operators.cleaning import dedupe_with_copies, fill_means
from skyledger.operators.numbering import dense_row_ids
from skyledger.operators.quality import seasonal_outliers as _seasonal_outliers
from skyledger.operators.quality import validation_report as _validation_report
from skyledger.operators.rollups import combine_means, daily_table, mode_table, monthly_table
from skyledger.plans.observations import (
    GLOBAL_MEAN_FILL,
    MONTH_MEAN_FILL,
    FillPolicy,
    cleaned_observations,
    fill_input,
    observation_partials,
    parse_observations,
    write_parsed,
)
from skyledger.session import run_folder, work_root
from skyledger.sources.tables import read_readings

logger = logging.getLogger(__name__)

DAILY_COLUMNS = ["formatted_date", *[avg_name(m) for m in MEASURES], "wind_strength"]
MONTHLY_COLUMNS = ["month", *[avg_name(m) for m in MONTHLY_MEASURES], "mode_precip_type"]


class WeatherTables:
    """Daily and monthly tables of one fill policy, built from raw observation rows.

    The cleaned rows are aggregated once into partials per (station,) date and
    precipitation value; each table below combines those partials.
    """

    def __init__(
        self,
        raw: DataFrame,
        policy: FillPolicy = MONTH_MEAN_FILL,
        station_col: str | None = None,
        time_col: str = "observed_at",
        shared: bool = False,
    ):
        self.raw = raw
        self.policy = policy
        self.station_col = station_col
        self.time_col = time_col
        self.shared = shared

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_observations(self.raw, self.time_col)

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaned_observations(self.parsed, self.policy, self.station_col, self.time_col)

    @cached_property
    def partials(self) -> DataFrame:
        """Partials of the cleaned rows.

        When several tables are read from one object (`shared`), the partials
        are checkpointed to the shared work folder once, which cuts the lineage
        back to the raw rows and keeps the raw data from being scanned again
        for each table.
        """
        parts = observation_partials(self.cleaned, self.station_col)
        if self.shared:
            work_root(self.raw.sparkSession)
            parts = parts.checkpoint()
        return parts

    def stage(self, folder: str) -> int:
        """Parse the raw rows once: write them under `folder`, from where all tables read them afterwards.

        Returns how many rows have an unreadable time. They lie apart, in `parsed/status=unparseable`.
        """
        path = os.path.join(folder, "parsed")
        self.parsed = write_parsed(self.parsed, path)
        return self.quarantine.count()

    @property
    def _extra(self) -> list[str]:
        return [self.station_col] if self.station_col else []

    @cached_property
    def daily(self) -> DataFrame:
        # Alone, the daily table needs no precipitation votes: one aggregation level less.
        parts = self.partials if self.shared else observation_partials(self.cleaned, self.station_col, by_vote=False)
        return daily_table(parts, MEASURES, extra_keys=self._extra)

    @cached_property
    def monthly(self) -> DataFrame:
        return monthly_table(self.partials, MONTHLY_MEASURES, extra_keys=self._extra)

    @cached_property
    def year_monthly(self) -> DataFrame:
        return monthly_table(self.partials, MONTHLY_MEASURES, extra_keys=self._extra, by_year=True)

    def mode_by(self, keys: dict) -> DataFrame:
        return mode_table(self.partials, list(keys), "mode_precip_type", keys)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rows set aside because their time text is unreadable."""
        return self.parsed.where(F.col("status") == STATUS_UNPARSEABLE)

    @cached_property
    def outliers(self) -> DataFrame:
        return _seasonal_outliers(self.daily)

    @cached_property
    def report(self) -> DataFrame:
        return _validation_report(self.daily, self.monthly, group=self._extra)


def month_tables(spark: SparkSession, base_dir: str, shared: bool = False) -> WeatherTables:
    return WeatherTables(read_readings(spark, base_dir), MONTH_MEAN_FILL, shared=shared)


def global_tables(spark: SparkSession, base_dir: str, shared: bool = False) -> WeatherTables:
    return WeatherTables(read_readings(spark, base_dir), GLOBAL_MEAN_FILL, shared=shared)


def station_tables(spark: SparkSession, base_dir: str, shared: bool = False) -> WeatherTables:
    return WeatherTables(read_readings(spark, base_dir), MONTH_MEAN_FILL, station_col="station_code", shared=shared)


# ---- published tables -------------------------------------------------------


def written_table(tables: WeatherTables, name: str, root: str) -> DataFrame:
    """Write the `daily` or `monthly` table under `root`, in order of its key, and read it back.

    Rows with an unreadable time are set aside beside it.
    """
    quarantined = tables.stage(root)
    if quarantined:
        logger.warning("%d rows with an unreadable time set aside under %s", quarantined, root)
    table, path = getattr(tables, name), os.path.join(root, name)
    # One row per date or month: one task holds them all.
    table.repartition(1).sortWithinPartitions(table.columns[0]).write.parquet(path)
    return tables.raw.sparkSession.read.schema(table.schema).parquet(path)


def daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily table, month-of-year mean fill, one row per local date, written in date order."""
    return written_table(month_tables(spark, base_dir), "daily", run_folder(spark, "daily_weather"))


def monthly_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly table, month-of-year mean fill, one row per month of year, written in month order."""
    return written_table(month_tables(spark, base_dir), "monthly", run_folder(spark, "monthly_weather"))


def daily_weather_global_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily table, whole-table mean fill, written in date order."""
    return written_table(global_tables(spark, base_dir), "daily", run_folder(spark, "daily_weather_global_fill"))


def monthly_weather_global_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly table, whole-table mean fill, written in month order."""
    return written_table(global_tables(spark, base_dir), "monthly", run_folder(spark, "monthly_weather_global_fill"))


def daily_weather_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily table per station: fill groups and the daily key both include the station."""
    return station_tables(spark, base_dir).daily


def monthly_weather_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly table per station and month of year."""
    return station_tables(spark, base_dir).monthly


def year_month_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Means and mode per calendar year and month over the month-fill cleaned rows."""
    return month_tables(spark, base_dir).year_monthly


def daily_precip_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tie-aware precipitation mode per local date, with its top count."""
    t = month_tables(spark, base_dir)
    return t.mode_by({"formatted_date": F.col("local_date")})


def monthly_precip_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tie-aware precipitation mode per month of year, with its top count."""
    t = month_tables(spark, base_dir)
    return t.mode_by({"month": F.month("local_date")})


def daily_weather_with_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily table with a gapless surrogate id in date order (1 for the earliest date)."""
    daily = month_tables(spark, base_dir).daily
    return dense_row_ids(daily, "formatted_date").select("id", *DAILY_COLUMNS)


def preview_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten earliest days of the daily table (a distributed top-k, not a full sort)."""
    return month_tables(spark, base_dir).daily.orderBy("formatted_date").limit(10)


# ---- quality ----------------------------------------------------------------


def _report(tables: WeatherTables) -> DataFrame:
    return tables.report.select("table_name", "rule", "column_name", "violations")


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the sixteen quality rules, month-of-year fill variant."""
    return _report(month_tables(spark, base_dir, shared=True))


def validation_report_global_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the sixteen quality rules, whole-table fill variant."""
    return _report(global_tables(spark, base_dir, shared=True))


def station_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the rules with at least one violation on the per-station tables."""
    report = station_tables(spark, base_dir, shared=True).report
    return report.where(F.col("violations") > 0).select(
        "station_code", "table_name", "rule", "column_name", "violations"
    )


def seasonal_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose mean temperature is null or outside the month's band; reported, not removed."""
    return month_tables(spark, base_dir).outliers


def station_outlier_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-days outside the month's band, from the per-station daily table."""
    out = _seasonal_outliers(station_tables(spark, base_dir).daily)
    return out.select("station_code", "formatted_date", "avg_temperature_c", "month")


def outlier_count_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of year: days in the daily table and how many are seasonal outliers."""
    daily = month_tables(spark, base_dir).daily.withColumn("month", F.month("formatted_date"))
    return daily.groupBy("month").agg(
        F.count(F.lit(1)).alias("day_count"),
        F.count_if(outside_band(F.col("avg_temperature_c"), F.col("month"))).cast("long").alias("outlier_days"),
    )


def wind_class_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per wind class of the daily table; days without a class form their own row."""
    daily = month_tables(spark, base_dir).daily
    return daily.groupBy("wind_strength").agg(F.count(F.lit(1)).alias("day_count"))


def station_wind_class_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per station and wind class of the per-station daily table."""
    daily = station_tables(spark, base_dir).daily
    return daily.groupBy("station_code", "wind_strength").agg(F.count(F.lit(1)).alias("day_count"))


# ---- cleaning stages --------------------------------------------------------


def parse_observed_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading's time text with its parse status, local time, date, month and offset."""
    raw = read_readings(spark, base_dir).select("observed_at")
    return with_parsed_time(raw)


def unparseable_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct present-but-unreadable time texts and how many readings hold each."""
    t = month_tables(spark, base_dir)
    return t.quarantine.groupBy("observed_at").agg(F.count(F.lit(1)).alias("row_count"))


def dedupe_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable readings de-duplicated after cutting time to the local date, with copy counts."""
    t = month_tables(spark, base_dir)
    rows = t.parsed.where(F.col("status") == STATUS_OK)
    keep = [c for c in t.raw.columns if c != "observed_at"]
    return dedupe_with_copies(rows.select("local_date", *keep))


def monthly_fill_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-of-year means of the five filled measures, over readable rows before de-duplication."""
    t = month_tables(spark, base_dir)
    rows = t.parsed.where(F.col("status") == STATUS_OK)
    means = fill_means(rows, MONTH_MEAN_FILL.measures, by=["month"])
    return means.select("month", *[F.col(f"_fill_{m}").alias(f"mean_{m}") for m in MONTH_MEAN_FILL.measures])


def global_fill_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table means of the three filled measures, counting rows without a date."""
    t = global_tables(spark, base_dir)
    means = fill_means(fill_input(t.parsed, GLOBAL_MEAN_FILL), GLOBAL_MEAN_FILL.measures)
    return means.select(*[F.col(f"_fill_{m}").alias(f"mean_{m}") for m in GLOBAL_MEAN_FILL.measures])


def daily_reading_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local date: readable raw rows, rows kept after fill and de-duplication, and stations."""
    t = month_tables(spark, base_dir)
    raw = (
        t.parsed.where(F.col("status") == STATUS_OK)
        .groupBy("local_date")
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("station_code").alias("stations"))
    )
    kept = combine_means(t.partials, ["local_date"], (), with_mode=False).select(
        "local_date", F.col("row_count").alias("kept_rows")
    )
    joined = raw.join(kept, "local_date", "left")
    return joined.select(
        F.col("local_date").alias("formatted_date"),
        "raw_rows",
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
        "stations",
    )


def fill_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fill variant and filled column: gaps that got a value and gaps left empty.

    A gap stays empty only when its whole fill group has no present value, so
    the counts come from one aggregate per group, without joining the means back.
    """
    t = month_tables(spark, base_dir)

    def impact(variant: str, policy: FillPolicy, by: list[str]) -> DataFrame:
        rows = fill_input(t.parsed, policy)
        aggs = []
        for m in policy.measures:
            aggs += [F.count_if(F.col(m).isNull()).alias(f"_gap_{m}"), F.count(m).alias(f"_has_{m}")]
        per_group = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
        entries = [
            F.struct(
                F.lit(variant).alias("variant"),
                F.lit(m).alias("column_name"),
                F.when(F.col(f"_has_{m}") > 0, F.col(f"_gap_{m}")).otherwise(0).alias("filled"),
                F.when(F.col(f"_has_{m}") == 0, F.col(f"_gap_{m}")).otherwise(0).alias("unfilled"),
            )
            for m in policy.measures
        ]
        exploded = per_group.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        return exploded.groupBy("variant", "column_name").agg(
            F.sum("filled").cast("long").alias("filled_count"),
            F.sum("unfilled").cast("long").alias("unfilled_count"),
        )

    return impact("A", MONTH_MEAN_FILL, ["month"]).unionByName(impact("B", GLOBAL_MEAN_FILL, []))


def variant_daily_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates and measures where the two fill variants' daily tables disagree.

    Both daily tables hold one row per date (bounded by the calendar), so the
    join is between two small tables.
    """
    a = month_tables(spark, base_dir).daily
    b = global_tables(spark, base_dir).daily
    measures = [avg_name(m) for m in MEASURES]
    joined = a.select("formatted_date", *[F.col(c).alias(f"a_{c}") for c in measures]).join(
        b.select("formatted_date", *[F.col(c).alias(f"b_{c}") for c in measures]), "formatted_date", "full"
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"a_{c}").alias("value_a"), F.col(f"b_{c}").alias("value_b"))
        for c in measures
    ]
    long = joined.select("formatted_date", F.explode(F.array(*entries)).alias("e")).select("formatted_date", "e.*")
    va, vb = F.col("value_a"), F.col("value_b")
    one_null = va.isNull() != vb.isNull()
    differ = F.abs(va - vb) > F.lit(1e-9) * F.greatest(F.abs(va), F.abs(vb))
    return long.where(one_null | (va.isNotNull() & vb.isNotNull() & differ))
