"""Physical plans: no Python in the readings jobs, broadcast lookups, parse evaluated once."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from skyledger.plans import profiles, weather_tables


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize(
    "query",
    [lambda s, d: weather_tables.month_tables(s, d).daily, lambda s, d: weather_tables.month_tables(s, d).monthly,
     lambda s, d: weather_tables.global_tables(s, d).daily, weather_tables.validation_report, profiles.late_arrivals, profiles.missing_value_profile],
)
def test_no_python_in_readings_plans(no_aqe, odd, query):
    text = plan(query(no_aqe, odd))
    assert "EvalPython" not in text and "MapInPandas" not in text and "PythonUDF" not in text


def test_month_means_are_broadcast_and_parse_runs_once(no_aqe, odd):
    text = plan(weather_tables.month_tables(no_aqe, odd).daily)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    # The parse is a generator and every filter on its status sits above it.
    assert text.count("regexp_extract") <= 4
    assert "Generate" in text


def test_scan_prunes_columns(no_aqe, odd):
    text = plan(profiles.late_arrivals(no_aqe, odd))
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("summary" not in s and "humidity" not in s for s in read_schemas)
