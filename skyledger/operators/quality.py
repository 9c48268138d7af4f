"""Data-quality rules on the daily and monthly tables.

Each rule is a predicate that marks an offending row. All rules of a table are
counted in one aggregate pass, then unpivoted to one row per rule. Blocking
rules run in a fixed order and the first one with violations fails the run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    outside_band,
)

DAILY = "daily_weather"
MONTHLY = "monthly_weather"


@dataclass(frozen=True)
class Rule:
    """One check: the table it reads, its name, the column and the offending-row predicate."""

    table: str
    rule: str
    column: str
    offends: Callable[[Column], Column]
    blocking: bool = True


def _not_null(c: Column) -> Column:
    return c.isNull()


def _outside(lo: float, hi: float) -> Callable[[Column], Column]:
    return lambda c: (c < lo) | (c > hi)


def _negative(c: Column) -> Column:
    return c < 0


def _seasonal(c: Column) -> Column:
    return outside_band(c, F.month("formatted_date"))


def weather_rules() -> list[Rule]:
    """The sixteen rules, in the order blocking checks are evaluated."""
    t_lo, t_hi = TEMPERATURE_RANGE
    h_lo, h_hi = HUMIDITY_RANGE
    rules = [
        Rule(DAILY, "not_null", c, _not_null)
        for c in (
            "avg_temperature_c",
            "avg_apparent_temperature_c",
            "avg_humidity",
            "avg_wind_speed_kmh",
            "avg_visibility_km",
            "avg_pressure_millibars",
        )
    ]
    rules += [
        Rule(MONTHLY, "not_null", c, _not_null)
        for c in ("avg_temperature_c", "avg_humidity", "avg_visibility_km", "avg_pressure_millibars")
    ]
    rules += [
        Rule(DAILY, "temperature_range", "avg_temperature_c", _outside(t_lo, t_hi)),
        Rule(MONTHLY, "temperature_range", "avg_temperature_c", _outside(t_lo, t_hi)),
        Rule(DAILY, "humidity_range", "avg_humidity", _outside(h_lo, h_hi)),
        Rule(MONTHLY, "humidity_range", "avg_humidity", _outside(h_lo, h_hi)),
        Rule(DAILY, "wind_non_negative", "avg_wind_speed_kmh", _negative),
        Rule(DAILY, "seasonal_band", "avg_temperature_c", _seasonal, blocking=False),
    ]
    return rules


def breaks_any(table: str, rules: Sequence[Rule] | None = None) -> Column:
    """Whether a row of `table` breaks at least one blocking rule."""
    broken = [r.offends(F.col(r.column)) for r in rules or weather_rules() if r.table == table and r.blocking]
    return F.exists(F.array(*(F.coalesce(b, F.lit(False)) for b in broken)), lambda is_broken: is_broken)


# What single values must keep: column, rule, and the test for a broken value.
VALUE_RULES = (
    ("temperature_c", "temperature_range", _outside(*TEMPERATURE_RANGE)),
    ("humidity", "humidity_range", _outside(*HUMIDITY_RANGE)),
    ("wind_speed_kmh", "wind_non_negative", _negative),
)


def broken_values(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per impossible value, with the columns in `keep`, its column, the value and the rule that it breaks."""
    found = [
        F.when(offends(F.col(column)), F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"), F.lit(rule).alias("rule")))
        for column, rule, offends in VALUE_RULES
    ]
    return rows.select(*keep, F.inline(F.array_compact(F.array(*found))))


def without_broken_values(rows: DataFrame) -> DataFrame:
    """The rows with every impossible value turned into null; all other values stay."""
    return rows.withColumns({column: F.when(~offends(F.col(column)), F.col(column)) for column, _, offends in VALUE_RULES})


def validation_report(
    daily: DataFrame, monthly: DataFrame, group: Sequence[str] = (), rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Violations of every rule on both tables, optionally per group (for example per station).

    Columns: group columns, table_name, rule, column_name, violations, rule_order.
    """
    rules = list(rules or weather_rules())
    indexed = list(enumerate(rules))
    daily_rules = [(o, r) for o, r in indexed if r.table == DAILY]
    monthly_rules = [(o, r) for o, r in indexed if r.table == MONTHLY]
    d = _report_one_ordered(daily, daily_rules, group)
    m = _report_one_ordered(monthly, monthly_rules, group)
    return d.unionByName(m)


def _report_one_ordered(table: DataFrame, ordered: list[tuple[int, Rule]], group: Sequence[str]) -> DataFrame:
    counts = [F.count_if(r.offends(F.col(r.column))).alias(f"_v{o}") for o, r in ordered]
    agg = table.groupBy(*group).agg(*counts) if group else table.agg(*counts)
    entries = [
        F.struct(
            F.lit(r.table).alias("table_name"),
            F.lit(r.rule).alias("rule"),
            F.lit(r.column).alias("column_name"),
            F.col(f"_v{o}").cast("long").alias("violations"),
            F.lit(o).alias("rule_order"),
        )
        for o, r in ordered
    ]
    return agg.select(*group, F.explode(F.array(*entries)).alias("_e")).select(*group, "_e.*")


class ValidationError(ValueError):
    """A blocking quality rule failed; the run publishes nothing."""


def first_blocking_failure(report_rows: Sequence, rules: Sequence[Rule] | None = None):
    """The first blocking rule, in rule order, whose violations are above zero, or None.

    `report_rows` are the collected rows of `validation_report` (sixteen rows).
    """
    rules = list(rules or weather_rules())
    by_order = {row["rule_order"]: row for row in report_rows}
    for order, rule in enumerate(rules):
        row = by_order.get(order)
        if rule.blocking and row is not None and row["violations"] > 0:
            return row
    return None


def seasonal_outliers(daily: DataFrame) -> DataFrame:
    """Days whose mean temperature is null or outside its month's inclusive band, with month."""
    with_month = daily.withColumn("month", F.month("formatted_date"))
    return with_month.where(outside_band(F.col("avg_temperature_c"), F.col("month")))
