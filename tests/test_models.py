"""Learned fills, checked on held-out readings."""

from __future__ import annotations

from skyledger.plans import models
from skyledger.plans.weather_tables import month_tables


def test_precip_classifier_beats_majority(spark, sf001):
    parsed = month_tables(spark, sf001).parsed
    accuracy = models.holdout_accuracy(parsed)
    labelled = models.precip_training_rows(parsed).where("precip_label is not null")
    majority = labelled.groupBy("precip_label").count().orderBy("count", ascending=False).first()["count"]
    assert accuracy > majority / labelled.count()
    filled = models.precip_type_classifier(spark, sf001)
    assert filled.where("precip_type_filled is null").count() == 0
    assert filled.where("precip_source = 'predicted'").count() > 0


def test_temperature_regression_beats_month_mean(spark, sf001):
    parsed = month_tables(spark, sf001).parsed
    regression, month_mean = models.temperature_holdout_rmse(parsed)
    assert regression < month_mean
    filled = models.temperature_fill_model(spark, sf001)
    assert filled.where("temperature_filled is null and apparent_temperature_c is not null").count() == 0
