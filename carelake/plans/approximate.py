"""Approximate aggregates for fast dashboards.

Sketch-based aggregates keep bounded state per group (a HyperLogLog register
array, a quantile summary), merge map-side and never gather a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.columns import report_month
from carelake.plans import silver
from carelake.plans.gold import clean

KEY = "_source_system"

# Relative standard deviation of the distinct-count sketch: 1% keeps small
# counts within a couple of units and large ones well within 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def build_approx_distinct_patients_by_department(t: DataFrame) -> DataFrame:
    rows = clean(t).withColumn("report_month", report_month("service_date"))
    return rows.groupBy("dept_id", KEY, "report_month").agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).alias("approx_patients")
    )


def approx_distinct_patients_by_department(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_distinct_patients_by_department(silver.silver_transactions(spark, root))


def build_approx_claim_amount_quantiles(claims: DataFrame) -> DataFrame:
    rows = clean(claims).where(F.col("claim_amount").isNotNull())
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("payor_id", KEY).agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
    return out.select(
        "payor_id", KEY, "claims",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_claim_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_claim_amount_quantiles(silver.silver_claims(spark, root))


def build_approx_top_procedures(t: DataFrame, report_share: float = 0.0175) -> DataFrame:
    """Heavy-hitter procedure codes per hospital and month.

    Counts are combined map-side per (hospital, month, code), so the shuffle
    carries one partial count per code and map task; codes holding at least
    ``report_share`` of their group's rows are reported. The threshold sits
    between the 1.5% floor and the 2% guarantee.
    """
    rows = clean(t).withColumn("report_month", report_month("service_date"))
    counts = rows.groupBy(KEY, "report_month", "procedure_code").agg(F.count(F.lit(1)).alias("approx_count"))
    total = F.sum("approx_count").over(Window.partitionBy(KEY, "report_month"))
    return counts.withColumn("_n", total).where(F.col("approx_count") >= F.col("_n") * report_share).drop("_n")


def approx_top_procedures(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_top_procedures(silver.silver_transactions(spark, root))
