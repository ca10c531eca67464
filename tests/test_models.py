"""Predictive jobs meet their quality bars on held-out later rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carelake.plans import models, silver


def test_denial_classifier_ranks_later_claims(spark, sf01):
    scored = models.claim_denial_model(spark, sf01)
    assert scored.where("denial_probability < 0 OR denial_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="denial_probability", labelCol="y").evaluate(
        scored.withColumn("y", F.col("label").cast("double")))
    assert auc >= 0.65


def test_payment_delay_beats_the_training_mean(spark, sf01):
    predicted = models.payment_delay_model(spark, sf01)
    train = models.delay_examples(silver.silver_transactions(spark, sf01)).where(
        F.col("service_date") < F.lit(models.DELAY_SPLIT))
    mean = train.agg(F.avg("lag_days")).first()[0]
    r = predicted.agg(F.avg(F.abs(F.col("lag_days") - F.col("predicted_lag_days"))).alias("mae"),
                      F.avg(F.abs(F.col("lag_days") - F.lit(mean))).alias("base")).first()
    assert r.mae <= 0.8 * r.base


def test_training_passes_over_stored_examples(spark, sf001):
    claims = silver.silver_claims(spark, sf001)
    scored = models.build_claim_denial_model(claims, silver.silver_encounters(spark, sf001))
    assert scored.inputFiles() and all("/model-examples/" in file for file in scored.inputFiles())


def test_forecast_covers_every_series(spark, sf001):
    f = models.monthly_revenue_forecast(spark, sf001)
    series = silver.silver_transactions(spark, sf001).where("NOT _is_quarantined").select(
        "dept_id", "_source_system").distinct().count()
    assert f.count() == 3 * series
    assert f.where("forecast_revenue < 0").count() == 0
    assert {r.method for r in f.collect()} <= set(models.FORECAST_METHODS)
    assert f.where("backtest_mae < 0").count() == 0
