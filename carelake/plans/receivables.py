"""Money still owed: payments missing from the loaded tables, month-end balances, and
what will finally be paid.

Silver keeps the first loaded version of a transaction. These jobs read the landed
versions, so that payments that came later count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.columns import epoch_ms_to_date, money, report_month
from carelake.operators.dedupe import first_per_key
from carelake.plans import silver
from carelake.plans.gold import clean
from carelake.sources.tables import read_raw

KEY = "_source_system"
LAST_MONTH = "2024-12"
MONTH_END = dt.date(2024, 12, 31)


def newest_versions(raw: DataFrame, ties: list[str]) -> DataFrame:
    """The version of each transaction that was modified last, ties to the greatest
    values of ``ties`` in turn, NULL lowest."""
    return first_per_key(raw, ["datasource", "transactionid"], [F.desc_nulls_last(c) for c in ("modifieddate", *ties)])


def build_unposted_payments(raw: DataFrame) -> DataFrame:
    """Clean transactions loaded without a payment for which one landed later.

    Only unpaid transactions meet paid rows in the join; of several the newest counts.
    """
    first = silver.first_loaded_version(raw, "transactionid")
    unpaid = clean(silver.conform_transactions(first, keep=("landing_date",))).where(F.col("paid_amount").isNull())
    kept = ["transaction_id", KEY, "payor_id", "line_of_business", "service_date"]
    paid = raw.where(F.col("paidamount").isNotNull()).select(
        "transactionid", "datasource", F.struct("modifieddate", F.col("landing_date").alias("posted_on"), "paidamount", "paiddate").alias("_posting"))
    later = (
        (F.col("src_transaction_id") == F.col("transactionid")) & (F.col(KEY) == F.col("datasource"))
        & (F.col("_posting.posted_on") > F.col("landing_date"))
    )
    posted = unpaid.select(*kept, "src_transaction_id", "landing_date").join(paid, later)
    newest = posted.groupBy(*kept).agg(F.max("_posting").alias("_posting"))
    return newest.select(
        *kept, F.col("_posting.paidamount").alias("paid_amount"), epoch_ms_to_date("_posting.paiddate").alias("paid_date"), "_posting.posted_on")


def unposted_payments(spark: SparkSession, root: str) -> DataFrame:
    return build_unposted_payments(read_raw(spark, root, "hosp_transactions"))


def build_receivables_rollforward(raw: DataFrame, last_month: str = LAST_MONTH) -> DataFrame:
    """Opening balance, billed, collected and closing balance per hospital, payor and month.

    Amounts become monthly sums first; the balance then runs over one row per month.
    """
    last = F.to_date(F.lit(f"{last_month}-01"))
    rows = newest_versions(raw, ["paidamount", "paiddate", "servicedate", "amount", "payorid"])
    rows = rows.where(F.col("amount").isNotNull() & F.col("servicedate").isNotNull()).select(
        F.col("datasource").alias(KEY), F.col("payorid").alias("payor_id"), "amount", "paidamount",
        F.trunc(epoch_ms_to_date("servicedate"), "month").alias("_service"),
        F.trunc(epoch_ms_to_date("paiddate"), "month").alias("_paid"))
    pair = [KEY, "payor_id"]
    moves = F.array(
        F.struct(F.col("_service").alias("month"), money("amount").alias("billed"), money(F.lit(0)).alias("collected")),
        F.struct(F.greatest("_service", "_paid").alias("month"), money(F.lit(0)).alias("billed"),
                 money(F.coalesce("paidamount", F.lit(0.0))).alias("collected")))
    moved = rows.select(*pair, F.inline(moves))
    # Every month from the pair's first one gets a row, also one without any movement.
    months = rows.where(F.col("_service") <= last).groupBy(*pair).agg(F.min("_service").alias("_first"))
    months = months.select(*pair, F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
                           money(F.lit(0)).alias("billed"), money(F.lit(0)).alias("collected"))
    sums = moved.where(F.col("month") <= last).unionByName(months).groupBy(*pair, "month").agg(
        F.sum("billed").alias("billed"), F.sum("collected").alias("collected"))
    closing = F.sum(F.col("billed") - F.col("collected")).over(Window.partitionBy(*pair).orderBy("month"))
    balance = sums.withColumn("closing_balance", closing)
    opening = F.col("closing_balance") - F.col("billed") + F.col("collected")
    return balance.select(
        *pair, report_month("month").alias("month"), opening.cast("double").alias("opening_balance"),
        *[F.col(c).cast("double").alias(c) for c in ("billed", "collected", "closing_balance")])


def receivables_rollforward(spark: SparkSession, root: str, last_month: str = LAST_MONTH) -> DataFrame:
    return build_receivables_rollforward(read_raw(spark, root, "hosp_transactions"), last_month)


def build_payment_runoff_forecast(raw: DataFrame, month_end: dt.date = MONTH_END) -> DataFrame:
    """What will finally be paid per hospital and service month, by chain ladder.

    Payments are summed by service month and lag in months. How much the total of
    earlier service months grew from one lag to the next is applied to the later ones.
    """
    end = F.lit(month_end)
    rows = newest_versions(raw.where(F.col("landing_date") <= end), ["paidamount", "paiddate", "servicedate"])
    rows = rows.where("paidamount IS NOT NULL AND paiddate IS NOT NULL AND servicedate IS NOT NULL").select(
        F.col("datasource").alias(KEY), "paidamount",
        epoch_ms_to_date("servicedate").alias("_service"), epoch_ms_to_date("paiddate").alias("_paid"))
    number = lambda day: F.year(day) * 12 + F.month(day)
    lag = F.greatest(F.lit(0), number(F.col("_paid")) - number(F.col("_service")))
    paid = rows.where((F.col("_service") <= end) & (F.col("_paid") <= end)).groupBy(
        KEY, report_month("_service").alias("service_month"), (number(end) - number(F.col("_service"))).alias("age"), lag.alias("lag")
    ).agg(F.sum(money("paidamount")).alias("paid"))
    month = [KEY, "service_month", "age"]
    lags = paid.select(*month).distinct().select(*month, F.explode(F.sequence(F.lit(0), "age")).alias("lag"), money(F.lit(0)).alias("paid"))
    by_lag = Window.partitionBy(*month).orderBy("lag")
    totals = paid.unionByName(lags).groupBy(*month, "lag").agg(F.sum("paid").alias("paid")).withColumn("total", F.sum("paid").over(by_lag))
    growing = totals.withColumn("next", F.lead("total").over(by_lag)).where(F.col("lag") < F.col("age"))
    sums = growing.groupBy(F.col(KEY).alias("_source"), F.col("lag").alias("_lag")).agg(F.sum("total").alias("_from"), F.sum("next").alias("_to"))
    growth = sums.select("_source", "_lag", F.when(F.col("_from") == 0, 1.0).otherwise(F.try_divide(F.col("_to").cast("double"), F.col("_from").cast("double"))).alias("_growth"))
    today = totals.where(F.col("lag") == F.col("age"))
    ahead = today.join(growth, (F.col(KEY) == F.col("_source")) & (F.col("_lag") >= F.col("age")), "left")
    factors = ahead.groupBy(*month, "total").agg(F.coalesce(F.product("_growth"), F.lit(1.0)).alias("completion_factor"))
    to_date = F.col("total").cast("double")
    return factors.select(
        KEY, "service_month", to_date.alias("paid_to_date"), "completion_factor", (to_date * F.col("completion_factor")).alias("expected_final_paid"))


def payment_runoff_forecast(spark: SparkSession, root: str, month_end: dt.date = MONTH_END) -> DataFrame:
    return build_payment_runoff_forecast(read_raw(spark, root, "hosp_transactions"), month_end)
