"""Learned fills: precipitation type and temperature.

Both models are Spark ML pipelines trained on the readings whose target is
present and applied to the readings whose target is missing. Training and
scoring are distributed; only model coefficients reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.timestamps import STATUS_OK
from skyledger.functions.weather import MISSING_TOKENS, token_to_null
from skyledger.plans.weather_tables import month_tables

PRECIP_FEATURES = ("temperature_c", "humidity", "pressure_millibars")
PRECIP_CLASSES = ("rain", "snow")
TEMPERATURE_FEATURES = ("apparent_temperature_c", "humidity", "wind_speed_kmh", "doy_sin", "doy_cos", "year_frac")


def precip_label(col) -> F.Column:
    """`rain` or `snow` from a free-text precipitation type (case and spaces ignored), else null."""
    norm = F.lower(F.trim(col))
    return F.when(norm.isin(*PRECIP_CLASSES), norm)


def precip_model_pipeline() -> Pipeline:
    imputer = Imputer(inputCols=list(PRECIP_FEATURES), outputCols=[f"_{c}" for c in PRECIP_FEATURES])
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in PRECIP_FEATURES], outputCol="_raw_features")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True)
    indexer = StringIndexer(inputCol="precip_label", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0)
    return Pipeline(stages=[imputer, assembler, scaler, indexer, lr])


def precip_training_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == STATUS_OK).withColumn("precip_label", precip_label(F.col("precip_type")))


def fill_precip_type(readings_parsed: DataFrame, seed: int = 7) -> DataFrame:
    """Readable readings with precip_type_filled: the observed class, or the model's prediction.

    precip_source tells which: `observed` or `predicted`. Rows with a non-class
    value other than a missing token keep their text as observed.
    """
    rows = precip_training_rows(readings_parsed)
    train = rows.where(F.col("precip_label").isNotNull())
    model = precip_model_pipeline().fit(train)
    scored = model.transform(rows.withColumn("precip_label", F.coalesce("precip_label", F.lit("rain"))))
    predicted = F.when(F.col("prediction") == 0.0, F.lit(PRECIP_CLASSES[0])).otherwise(F.lit(PRECIP_CLASSES[1]))
    text = token_to_null(F.col("precip_type"), MISSING_TOKENS)
    observed = F.coalesce(precip_label(F.col("precip_type")), text)
    return scored.select(
        *readings_parsed.columns,
        F.coalesce(observed, predicted).alias("precip_type_filled"),
        F.when(observed.isNotNull(), F.lit("observed")).otherwise(F.lit("predicted")).alias("precip_source"),
    )


def precip_type_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable readings with a learned rain/snow type filled in where the observed type is missing."""
    parsed = month_tables(spark, base_dir).parsed
    filled = fill_precip_type(parsed)
    return filled.select(
        "observed_at", "station_code", "local_date", "precip_type", "temperature_c", "humidity",
        "pressure_millibars", "precip_type_filled", "precip_source",
    )


def holdout_accuracy(parsed: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> float:
    """Share of held-out labelled readings whose class the model predicts correctly."""
    rows = precip_training_rows(parsed).where(F.col("precip_label").isNotNull())
    keyed = rows.withColumn("_h", F.abs(F.xxhash64(*[F.col(c) for c in parsed.columns])) % 1000)
    train = keyed.where(F.col("_h") >= int(test_fraction * 1000))
    test = keyed.where(F.col("_h") < int(test_fraction * 1000))
    model = precip_model_pipeline().fit(train)
    scored = model.transform(test)
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def temperature_features(df: DataFrame) -> DataFrame:
    """Seasonal features of the local date: day-of-year on the unit circle and a year trend."""
    doy = F.dayofyear("local_date").cast("double")
    angle = F.lit(2 * math.pi) * doy / F.lit(365.25)
    return df.withColumns(
        {
            "doy_sin": F.sin(angle),
            "doy_cos": F.cos(angle),
            "year_frac": F.year("local_date").cast("double") - F.lit(2000.0),
        }
    )


def temperature_model_pipeline() -> Pipeline:
    inputs = list(TEMPERATURE_FEATURES)
    imputer = Imputer(inputCols=inputs, outputCols=[f"_{c}" for c in inputs])
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in inputs], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="temperature_c", regParam=0.0)
    return Pipeline(stages=[imputer, assembler, lr])


def fill_temperature(parsed: DataFrame) -> DataFrame:
    """Readable readings with temperature_filled: observed, or predicted by the regression."""
    rows = temperature_features(parsed.where(F.col("status") == STATUS_OK))
    model = temperature_model_pipeline().fit(rows.where(F.col("temperature_c").isNotNull()))
    scored = model.transform(rows)
    return scored.select(
        *parsed.columns,
        F.coalesce(F.col("temperature_c"), F.col("prediction")).alias("temperature_filled"),
        F.when(F.col("temperature_c").isNotNull(), F.lit("observed")).otherwise(F.lit("predicted")).alias(
            "temperature_source"
        ),
    )


def temperature_fill_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable readings with missing temperatures filled by a regression instead of month means."""
    filled = fill_temperature(month_tables(spark, base_dir).parsed)
    return filled.select(
        "observed_at", "station_code", "local_date", "apparent_temperature_c", "humidity", "wind_speed_kmh",
        "temperature_c", "temperature_filled", "temperature_source",
    )


def temperature_holdout_rmse(parsed: DataFrame, test_fraction: float = 0.2) -> tuple[float, float]:
    """Held-out RMSE of the regression fill and of the month-of-year mean fill, on known temperatures."""
    rows = temperature_features(parsed.where((F.col("status") == STATUS_OK) & F.col("temperature_c").isNotNull()))
    keyed = rows.withColumn("_h", F.abs(F.xxhash64(*[F.col(c) for c in parsed.columns])) % 1000)
    train = keyed.where(F.col("_h") >= int(test_fraction * 1000))
    test = keyed.where(F.col("_h") < int(test_fraction * 1000))
    model = temperature_model_pipeline().fit(train)
    reg = model.transform(test).agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("temperature_c"), 2)))).first()[0]
    means = train.groupBy("month").agg(F.avg("temperature_c").alias("_m"))
    base = (
        test.join(F.broadcast(means), "month", "left")
        .agg(F.sqrt(F.avg(F.pow(F.col("_m") - F.col("temperature_c"), 2))))
        .first()[0]
    )
    return reg, base
