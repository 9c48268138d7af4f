"""Weather constants and the column expressions built from them.

Everything that fixes a published value lives here: measure names, the
missing-value tokens, the wind scale and the seasonal temperature bands.
The operators take these as arguments, so another data set can pass its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six measures of an observation, in published order.
TEMPERATURE = "temperature_c"
APPARENT_TEMPERATURE = "apparent_temperature_c"
HUMIDITY = "humidity"
WIND_SPEED = "wind_speed_kmh"
VISIBILITY = "visibility_km"
PRESSURE = "pressure_millibars"

MEASURES = (TEMPERATURE, APPARENT_TEMPERATURE, HUMIDITY, WIND_SPEED, VISIBILITY, PRESSURE)

# Measures filled by the month-of-year mean fill (apparent temperature never is).
MONTH_FILL_MEASURES = (TEMPERATURE, HUMIDITY, WIND_SPEED, VISIBILITY, PRESSURE)
# Measures filled by the whole-table mean fill.
GLOBAL_FILL_MEASURES = (TEMPERATURE, HUMIDITY, WIND_SPEED)
# Measures averaged by the monthly rollups (no wind).
MONTHLY_MEASURES = (TEMPERATURE, APPARENT_TEMPERATURE, HUMIDITY, VISIBILITY, PRESSURE)

# Raw observation columns, as in the readings table.
READING_COLUMNS = (
    "observed_at",
    "station_code",
    "summary",
    "precip_type",
    TEMPERATURE,
    APPARENT_TEMPERATURE,
    HUMIDITY,
    WIND_SPEED,
    "wind_bearing_deg",
    VISIBILITY,
    PRESSURE,
    "ingested_at",
)

# Text that CSV readers treat as a missing value (the common pandas defaults).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Beaufort-style wind classes: upper edge of each right-closed bin in m/s, and its label.
WIND_CLASSES = (
    (1.5, "Calm"),
    (3.3, "Light Air"),
    (5.4, "Light Breeze"),
    (7.9, "Gentle Breeze"),
    (10.7, "Moderate Breeze"),
    (13.8, "Fresh Breeze"),
    (17.1, "Strong Breeze"),
    (20.7, "Near Gale"),
    (24.4, "Gale"),
    (28.4, "Strong Gale"),
    (32.6, "Storm"),
    (math.inf, "Violent Storm"),
)

# Inclusive seasonal band of a day's mean temperature in °C, per calendar month: month -> (low, high).
SEASONAL_BANDS = {
    1: (-50.0, 20.0),
    2: (-50.0, 20.0),
    3: (-40.0, 25.0),
    4: (-30.0, 30.0),
    5: (-20.0, 35.0),
    6: (-5.0, 35.0),
    7: (-1.0, 40.0),
    8: (0.0, 50.0),
    9: (-10.0, 50.0),
    10: (-20.0, 40.0),
    11: (-40.0, 30.0),
    12: (-50.0, 20.0),
}

# Plausibility bounds of the validation rules (inclusive).
TEMPERATURE_RANGE = (-50.0, 50.0)
HUMIDITY_RANGE = (0.0, 1.0)


def avg_name(measure: str) -> str:
    """Published name of a measure's mean."""
    return f"avg_{measure}"


def token_to_null(col: Column, tokens=MISSING_TOKENS) -> Column:
    """The text, or null when it is a missing-value token."""
    return F.when(~col.isin(*tokens), col)


def nan_to_null(col: Column) -> Column:
    """A double with NaN turned into null, so that means skip it."""
    return F.when(~F.isnan(col), col)


def kmh_to_ms(col: Column) -> Column:
    """km/h to m/s, multiplying first as the published classes were derived."""
    return col * 1000 / 3600


def wind_strength(speed_kmh: Column, classes=WIND_CLASSES) -> Column:
    """Label a mean wind speed in km/h by right-closed m/s bins starting above zero.

    Zero, negative and null speeds get no class.
    """
    ms = kmh_to_ms(speed_kmh)
    labelled = None
    for upper, label in classes:
        if math.isinf(upper):
            labelled = labelled.otherwise(F.lit(label)) if labelled is not None else F.lit(label)
            break
        cond = ms <= F.lit(upper)
        labelled = F.when(cond, F.lit(label)) if labelled is None else labelled.when(cond, F.lit(label))
    return F.when(ms > 0, labelled).cast("string")


def band_low(month: Column, bands=None) -> Column:
    """Lower bound of the seasonal band for a month 1-12."""
    bands = bands or SEASONAL_BANDS
    return F.try_element_at(month_values({m: lo for m, (lo, _) in bands.items()}), month)


def band_high(month: Column, bands=None) -> Column:
    """Upper bound of the seasonal band for a month 1-12."""
    bands = bands or SEASONAL_BANDS
    return F.try_element_at(month_values({m: hi for m, (_, hi) in bands.items()}), month)


def outside_band(value: Column, month: Column, bands=None) -> Column:
    """True when a value is null or outside its month's inclusive band."""
    inside = value.between(band_low(month, bands), band_high(month, bands))
    return ~F.coalesce(inside, F.lit(False))


def month_values(values: dict) -> Column:
    """A map from month 1-12 to a value."""
    pairs = []
    for month in sorted(values):
        pairs += [F.lit(int(month)), F.lit(float(values[month]))]
    return F.create_map(*pairs)
