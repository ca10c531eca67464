"""Predictive jobs built with ``pyspark.ml``: training and scoring are
distributed; no training rows are collected.

Categorical features are indexed and one-hot encoded (unseen values map to a
reserved slot); numeric features with gaps get a zero plus a missing flag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.plans import silver
from carelake.plans.gold import SilverTables, clean
from carelake.session import run_dir
from carelake.sinks.files import overwrite_table

KEY = "_source_system"
DENIAL_SPLIT = dt.date(2024, 7, 1)
DELAY_SPLIT = dt.date(2024, 1, 1)
SEED = 7
#: Training keeps its rows in memory, wider than they are stored.
ROWS_PER_TASK = 200_000


def _feature_stages(categorical: list[str], numeric: list[str]):
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                        outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features", handleInvalid="keep"
    )
    return [idx, ohe, assembler]


def _store(examples: DataFrame) -> tuple[DataFrame, int]:
    """Write the examples, so that the passes of a training do not each derive them again.

    Returns them read back and the number of parts in which a task can hold its rows."""
    path = run_dir(examples.sparkSession, "model-examples")
    rows = overwrite_table(examples, path)
    return examples.sparkSession.read.schema(examples.schema).parquet(path), 1 + rows // ROWS_PER_TASK


def _fit_and_score(train: DataFrame, test: DataFrame, features: list, learner, keys: list[str], parts: int) -> DataFrame:
    """Fit ``learner`` to the features of ``train`` and add its predictions to ``test``."""
    prepare = Pipeline(stages=features).fit(train)
    rows = prepare.transform(train).select(*keys, "features", "label_d").repartition(parts, *keys)
    return learner.fit(rows).transform(prepare.transform(test))


def _fill_numeric(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    out, names = df, []
    for c in columns:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            f"{c}_value", F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        )
        names += [f"{c}_value", f"{c}_missing"]
    return out, names


def _fill_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    for c in columns:
        df = df.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("<null>")))
    return df


# ---------------------------------------------------------------- claim denial

DENIAL_CATEGORICAL = ["payor_id", "payor_type", KEY, "encounter_kind"]
DENIAL_NUMERIC = ["claim_amount", "deductible", "coinsurance", "copay"]


def denial_examples(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Decided claims with their features and label (1 denied, 0 approved)."""
    status = F.lower(F.trim("claim_status"))
    e = encounters.select("encounter_id", KEY, F.lower(F.trim("encounter_type")).alias("encounter_kind"))
    labelled = clean(claims).withColumn(
        "label", F.when(status == "denied", F.lit(1)).when(status == "approved", F.lit(0))
    ).where(F.col("label").isNotNull())
    return labelled.join(e, ["encounter_id", KEY], "left")


def build_claim_denial_model(claims: DataFrame, encounters: DataFrame, split=DENIAL_SPLIT) -> DataFrame:
    """Train a gradient-boosted classifier on claims dated before ``split``
    and score every decided claim dated on or after it."""
    data = _fill_categorical(denial_examples(claims, encounters), DENIAL_CATEGORICAL)
    data, numeric = _fill_numeric(data, DENIAL_NUMERIC)
    data = data.withColumn("label_d", F.col("label").cast("double"))
    data, parts = _store(data.select("claim_id", "claim_date", "label", "label_d", *DENIAL_CATEGORICAL, *numeric))
    train = data.where(F.col("claim_date") < F.lit(split))
    test = data.where((F.col("claim_date") >= F.lit(split)))
    learner = GBTClassifier(labelCol="label_d", featuresCol="features", maxIter=20, maxDepth=4, seed=SEED)
    scored = _fit_and_score(train, test, _feature_stages(DENIAL_CATEGORICAL, numeric), learner, ["claim_id", KEY], parts)
    return scored.select(
        "claim_id", KEY, F.col("label").cast("int"),
        vector_to_array("probability")[1].alias("denial_probability"),
    )


def claim_denial_model(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_claim_denial_model(s.claims, s.encounters)


# ---------------------------------------------------------------- payment delay

DELAY_CATEGORICAL = ["payor_id", "line_of_business", KEY, "amount_type", "visit_type", "service_month"]


def delay_examples(t: DataFrame) -> DataFrame:
    return (
        clean(t).where(F.col("paid_date").isNotNull())
        .withColumn("lag_days", F.datediff("paid_date", "service_date").cast("int"))
        .withColumn("service_month", F.month("service_date").cast("string"))
    )


def build_payment_delay_model(t: DataFrame, split=DELAY_SPLIT) -> DataFrame:
    """Learn days-to-payment on services before ``split``; predict after."""
    data = _fill_categorical(delay_examples(t), DELAY_CATEGORICAL)
    data, numeric = _fill_numeric(data, ["amount"])
    data = data.withColumn("label_d", F.col("lag_days").cast("double"))
    data, parts = _store(data.select("transaction_id", "service_date", "lag_days", "label_d", *DELAY_CATEGORICAL, *numeric))
    train = data.where(F.col("service_date") < F.lit(split))
    test = data.where(F.col("service_date") >= F.lit(split))
    learner = GBTRegressor(labelCol="label_d", featuresCol="features", maxIter=15, maxDepth=5, seed=SEED, lossType="absolute")
    scored = _fit_and_score(train, test, _feature_stages(DELAY_CATEGORICAL, numeric), learner, ["transaction_id", KEY], parts)
    return scored.select(
        "transaction_id", KEY, "lag_days", F.col("prediction").alias("predicted_lag_days")
    )


def payment_delay_model(spark: SparkSession, root: str) -> DataFrame:
    return build_payment_delay_model(silver.silver_transactions(spark, root))


# ---------------------------------------------------------------- forecast

FORECAST_METHODS = ("linear_trend", "recent_mean", "mean")


def _fit(series: DataFrame, keys: list[str], recent: int) -> DataFrame:
    """Per series: trend coefficients, overall mean and mean of the last
    ``recent`` points, from rows (keys, _x, _rev) -- one aggregate row each."""
    last_x = F.max("_x").over(Window.partitionBy(*keys))
    marked = series.withColumn("_recent", F.col("_x") > last_x - recent)
    return marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_x").alias("_last_x"),
        F.avg("_rev").alias("_mean"),
        F.avg(F.when(F.col("_recent"), F.col("_rev"))).alias("_recent_mean"),
        F.regr_slope("_rev", "_x").alias("_slope"),
        F.regr_intercept("_rev", "_x").alias("_intercept"),
    )


def _predict(method: str, x) -> "F.Column":
    if method == "linear_trend":
        return F.coalesce(F.col("_intercept") + F.col("_slope") * x, F.col("_mean"))
    if method == "recent_mean":
        return F.col("_recent_mean")
    return F.col("_mean")


def build_monthly_revenue_forecast(t: DataFrame, horizon: int = 3, min_history: int = 6,
                                   recent: int = 6) -> DataFrame:
    """Next ``horizon`` months of collected revenue per department and
    hospital.

    Each series is the monthly sum of paid amounts from its first month to
    the latest month of the data, months without revenue counting as zero.
    Three methods compete: a least-squares trend (``regr_slope`` and
    ``regr_intercept``), the mean of the last ``recent`` months and the
    overall mean. Each is fitted without the series' last ``horizon`` months
    and scored on them (mean absolute error); the best method per series is
    refitted on the whole history to forecast. Series too short for a
    back-test use the overall mean. Every step is an aggregate with one row
    per series.
    """
    keys = ["dept_id", KEY]
    monthly = (
        clean(t).withColumn("_month", F.trunc("service_date", "month"))
        .groupBy(*keys, "_month")
        .agg(F.sum(F.coalesce(F.col("paid_amount"), F.lit(0.0)).cast("decimal(18,6)")).cast("double").alias("_rev"))
    )
    # The forecast origin is one date: the latest month with revenue.
    last = monthly.agg(F.max("_month")).first()[0]
    if last is None:
        return t.sparkSession.createDataFrame(
            [], "dept_id string, _source_system string, forecast_month string, forecast_revenue double, "
                "history_months bigint, method string, backtest_mae double")
    bounds = monthly.groupBy(*keys).agg(F.min("_month").alias("_first")).withColumn("_last", F.lit(last))
    filled = (
        bounds.withColumn("_month", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))))
        .join(monthly, [*keys, "_month"], "left")
        .withColumn("_rev", F.coalesce("_rev", F.lit(0.0)))
        .withColumn("_x", F.months_between("_month", "_first").cast("double"))
    )

    # back-test: fit without the last `horizon` months, score on them
    cut = F.max("_x").over(Window.partitionBy(*keys)) - horizon
    split = filled.withColumn("_train", F.col("_x") <= cut)
    train_fit = _fit(split.where("_train").select(*keys, "_x", "_rev"), keys, recent)
    holdout = split.where(~F.col("_train")).join(train_fit, keys)
    errors = holdout.groupBy(*keys).agg(
        *[F.avg(F.abs(F.col("_rev") - _predict(m, F.col("_x")))).alias(f"_err_{m}") for m in FORECAST_METHODS],
        F.max("_n").alias("_train_n"),
    )
    best = F.lit("mean")
    best_err = F.col("_err_mean")
    for m in ("recent_mean", "linear_trend"):
        better = F.col(f"_err_{m}") < best_err
        best = F.when(better, F.lit(m)).otherwise(best)
        best_err = F.when(better, F.col(f"_err_{m}")).otherwise(best_err)
    choice = errors.select(
        *keys,
        F.when(F.col("_train_n") >= min_history, best).otherwise(F.lit("mean")).alias("method"),
        F.when(F.col("_train_n") >= min_history, best_err).otherwise(F.col("_err_mean")).alias("backtest_mae"),
    )

    full_fit = _fit(filled.select(*keys, "_x", "_rev"), keys, recent).join(choice, keys, "left")
    full_fit = full_fit.withColumn("method", F.coalesce("method", F.lit("mean")))
    ahead = full_fit.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x = F.col("_last_x") + F.col("_step")
    value = F.when(F.col("method") == "linear_trend", _predict("linear_trend", x)).when(
        F.col("method") == "recent_mean", _predict("recent_mean", x)).otherwise(_predict("mean", x))
    return ahead.select(
        *keys,
        F.date_format(F.add_months(F.lit(last), F.col("_step")), "yyyy-MM").alias("forecast_month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_revenue"),
        F.col("_n").alias("history_months"),
        "method",
        "backtest_mae",
    )


def monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return build_monthly_revenue_forecast(silver.silver_transactions(spark, root))
