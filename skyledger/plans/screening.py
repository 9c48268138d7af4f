"""A refresh that publishes despite faulty sensors.

Impossible values are set aside one by one, instead of failing the whole run. They
count as gaps from the start, so no fill mean contains them. Days and months that
still break a blocking rule are held back; all others are published.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.timestamps import STATUS_OK
from skyledger.operators.quality import DAILY, MONTHLY, breaks_any, broken_values, without_broken_values
from skyledger.plans.refresh import TABLES, new_run, rollups, save_outliers
from skyledger.plans.weather_tables import WeatherTables
from skyledger.session import work_root
from skyledger.sources.sinks import PublishedTables
from skyledger.sources.tables import read_readings


def run_screened_refresh(raw: DataFrame, root: str, run_date: dt.date | None = None, database: str = "weather_screened") -> DataFrame:
    """Publish all sound days and months of `raw`; returns the published daily table.

    What is left out is written under `aside/<run>/`: `values` (with station, time and
    broken rule), `days` and `months`. Rows with an unreadable time are quarantined in
    the run's staging folder, and seasonal outliers are both published and saved apart.
    """
    run, staging = new_run(root)
    aside = os.path.join(root, "aside", run)
    tables = WeatherTables(raw)
    tables.stage(staging)
    readable = tables.parsed.where(f"status = '{STATUS_OK}'")
    keep = [c for c in ("station_code", "observed_at", "local_ts") if c in readable.columns]
    broken_values(readable, keep).write.parquet(os.path.join(aside, "values"))
    tables.parsed = without_broken_values(tables.parsed)

    published, written = PublishedTables(raw.sparkSession, root, database), []
    keys = ("formatted_date", "month")
    for table, name, folder, key in zip(rollups(tables, staging), (DAILY, MONTHLY), ("days", "months"), keys, strict=True):
        table.where(breaks_any(name)).write.parquet(os.path.join(aside, folder))
        written.append(published.write(table.where(~breaks_any(name)), name, run, key))
    save_outliers(written[0], root, run_date)
    published.release(run, TABLES)
    return written[0]


def screened_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table of the stored readings without impossible values and incomplete days, as published."""
    return run_screened_refresh(read_readings(spark, base_dir), os.path.join(work_root(spark), "screened_refresh"))
