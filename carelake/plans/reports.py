"""Analytic reports over the silver tables.

All reports read clean rows only (``_is_quarantined`` false). Money is summed
in decimal and returned as double. Per-entity sequences (a patient's stays, a
claim's revisions) use windows partitioned by the entity; group rankings are
computed after aggregation, so each window sees one row per group member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.columns import MONEY, exact_sum, iso_date, report_month, safe_divide
from carelake.plans import gold, silver
from carelake.plans.bronze import build_bronze_claims
from carelake.plans.gold import SilverTables, clean
from carelake.sources.tables import read_raw

KEY = "_source_system"
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def _money_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(MONEY))


# ---------------------------------------------------------------- encounters

def build_patient_readmission_30d(encounters: DataFrame, window_days: int = 30) -> DataFrame:
    """For each inpatient stay, the patient's next inpatient admission on a
    later day and whether it fell within ``window_days``.

    The next admission is found over the patient's distinct stay days (a
    partial aggregate first), so a patient with a huge number of stays is
    reduced to one row per day before any window sees it.
    """
    stays = clean(encounters).where(F.lower(F.trim("encounter_type")) == "inpatient")
    days = stays.select("patient_id", KEY, "encounter_date").distinct()
    by_patient = Window.partitionBy("patient_id", KEY).orderBy("encounter_date")
    nxt = days.withColumn("next_inpatient_date", F.lead("encounter_date").over(by_patient))
    out = stays.join(nxt, ["patient_id", KEY, "encounter_date"])
    gap = F.datediff("next_inpatient_date", "encounter_date")
    return out.select(
        "encounter_id", KEY, "patient_id", "dept_id", "encounter_date", "next_inpatient_date",
        F.coalesce((gap >= 1) & (gap <= window_days), F.lit(False)).alias("readmitted"),
    )


def patient_readmission_30d(spark: SparkSession, root: str) -> DataFrame:
    return build_patient_readmission_30d(silver.silver_encounters(spark, root))


def build_encounter_type_mix(encounters: DataFrame) -> DataFrame:
    kinds = clean(encounters).withColumn("encounter_kind", F.lower(F.trim("encounter_type")))
    counts = kinds.groupBy("dept_id", KEY, "encounter_kind").agg(F.count(F.lit(1)).alias("encounters"))
    per_dept = Window.partitionBy("dept_id", KEY)
    return counts.withColumn("share", F.col("encounters") / F.sum("encounters").over(per_dept))


def encounter_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return build_encounter_type_mix(silver.silver_encounters(spark, root))


def build_patient_visit_frequency(encounters: DataFrame) -> DataFrame:
    e = clean(encounters).withColumn("year", F.year("encounter_date"))
    out = e.groupBy("patient_id", KEY, "year").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("dept_id").alias("departments"),
        F.min("encounter_date").alias("first_visit"),
        F.max("encounter_date").alias("last_visit"),
    )
    gap = F.datediff("last_visit", "first_visit") / (F.col("encounters") - 1)
    return out.withColumn(
        "mean_gap_days", F.when(F.col("encounters") > 1, gap.cast("double"))
    ).withColumn("year", F.col("year").cast("int"))


def patient_visit_frequency(spark: SparkSession, root: str) -> DataFrame:
    return build_patient_visit_frequency(silver.silver_encounters(spark, root))


# ---------------------------------------------------------------- transactions

def build_patient_running_balance(t: DataFrame) -> DataFrame:
    """Running billed and paid amounts per patient in service order.

    A two-level prefix sum: day totals per patient are accumulated over the
    patient's days (one row per day), then rows are accumulated within their
    day and offset by the earlier days' totals. No window ever holds all of
    a patient's transactions, so one patient with a large share of rows
    spreads over as many tasks as it has service days.
    """
    rows = clean(t).select(
        "transaction_id", KEY, "patient_id", "service_date",
        F.col("amount").cast(MONEY).alias("_b"),
        F.coalesce(F.col("paid_amount"), F.lit(0.0)).cast(MONEY).alias("_p"),
    )
    patient_day = ["patient_id", KEY, "service_date"]
    days = rows.groupBy(*patient_day).agg(
        F.sum("_b").alias("_day_b"), F.sum("_p").alias("_day_p"), F.count(F.lit(1)).alias("_day_n"))
    before = Window.partitionBy("patient_id", KEY).orderBy("service_date").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = days.select(
        *patient_day,
        F.coalesce(F.sum("_day_b").over(before), F.lit(0)).alias("_off_b"),
        F.coalesce(F.sum("_day_p").over(before), F.lit(0)).alias("_off_p"),
        F.coalesce(F.sum("_day_n").over(before), F.lit(0)).alias("_off_n"),
    )
    within = Window.partitionBy(*patient_day).orderBy("transaction_id")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        rows.withColumn("_n", F.row_number().over(within))
        .withColumn("_cb", F.sum("_b").over(upto))
        .withColumn("_cp", F.sum("_p").over(upto))
        .join(offsets, patient_day)
    )
    billed = F.col("_off_b") + F.col("_cb")
    paid = F.col("_off_p") + F.col("_cp")
    return ranked.select(
        "transaction_id", KEY, "patient_id", "service_date",
        (F.col("_off_n") + F.col("_n")).cast("int").alias("seq"),
        billed.cast("double").alias("cumulative_billed"),
        paid.cast("double").alias("cumulative_paid"),
        (billed - paid).cast("double").alias("running_balance"),
    )


def patient_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return build_patient_running_balance(silver.silver_transactions(spark, root))


def build_duplicate_billing_suspects(t: DataFrame) -> DataFrame:
    keys = [KEY, "patient_id", "procedure_code", "service_date", "amount"]
    groups = clean(t).groupBy(*keys).agg(F.array_sort(F.collect_set("transaction_id")).alias("transaction_ids"))
    groups = groups.withColumn("copies", F.size("transaction_ids").cast("bigint")).where(F.col("copies") >= 2)
    excess = (F.col("amount").cast(MONEY) * (F.col("copies") - 1)).cast("double")
    return groups.select(*keys, "transaction_ids", "copies", excess.alias("excess_amount"))


def duplicate_billing_suspects(spark: SparkSession, root: str) -> DataFrame:
    return build_duplicate_billing_suspects(silver.silver_transactions(spark, root))


def build_icd_monthly_frequency(t: DataFrame) -> DataFrame:
    rows = clean(t).select(
        F.upper(F.trim("icd_code")).alias("icd"), report_month("service_date").alias("report_month"),
        KEY, "patient_id",
    )
    counts = rows.groupBy("icd", "report_month", KEY).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("patient_id").alias("patients")
    )
    w = Window.partitionBy("report_month", KEY).orderBy(F.desc("transactions"), F.asc("icd"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def icd_monthly_frequency(spark: SparkSession, root: str) -> DataFrame:
    return build_icd_monthly_frequency(silver.silver_transactions(spark, root))


def build_procedure_charge_outliers(t: DataFrame, min_rows: int = 30, z: float = 3.0) -> DataFrame:
    """Transactions more than ``z`` population standard deviations from their
    procedure's mean amount. Statistics are one aggregate row per code."""
    c = clean(t)
    stats = c.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("amount").alias("code_mean"),
        F.stddev_pop("amount").alias("code_sd"),
    ).where((F.col("_n") >= min_rows) & (F.col("code_sd") > 0))
    joined = c.select("transaction_id", KEY, "procedure_code", "amount").join(stats, "procedure_code")
    return joined.where(F.abs(F.col("amount") - F.col("code_mean")) > z * F.col("code_sd")).select(
        "transaction_id", KEY, "procedure_code", "amount", "code_mean", "code_sd",
        ((F.col("amount") - F.col("code_mean")) / F.col("code_sd")).alias("z_score"),
    )


def procedure_charge_outliers(spark: SparkSession, root: str) -> DataFrame:
    return build_procedure_charge_outliers(silver.silver_transactions(spark, root))


def build_payor_monthly_revenue(t: DataFrame) -> DataFrame:
    rows = clean(t).withColumn("report_month", report_month("service_date"))
    out = rows.groupBy("payor_id", KEY, "report_month").agg(
        F.count(F.lit(1)).alias("transactions"),
        _money_sum("amount").alias("_billed"),
        _money_sum("paid_amount").alias("_paid"),
        F.count(F.when(F.col("paid_amount").isNull(), 1)).alias("unpaid_transactions"),
    )
    rate = F.when(F.col("_paid").isNull() | (F.col("_billed") == 0), F.lit(None)).otherwise(
        F.col("_paid").cast("double") / F.col("_billed").cast("double")
    )
    return out.select(
        "payor_id", KEY, "report_month", "transactions",
        F.col("_billed").cast("double").alias("billed"), F.col("_paid").cast("double").alias("paid"),
        "unpaid_transactions", rate.alias("collection_rate"),
    )


def payor_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return build_payor_monthly_revenue(silver.silver_transactions(spark, root))


AGING_BUCKETS = ((0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, 180, "91-180"))


def build_ar_aging_buckets(t: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = F.lit(as_of)
    rows = clean(t).where((F.col("service_date") <= a) & (F.col("amount") > 0))
    open_rows = rows.where(F.col("paid_date").isNull() | (F.col("paid_date") > a))
    age = F.datediff(a, F.col("service_date"))
    bucket = None
    for lo, hi, label in AGING_BUCKETS:
        cond = (age >= lo) & (age <= hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    bucket = bucket.otherwise(F.lit("181+"))
    return open_rows.withColumn("bucket", bucket).groupBy(KEY, "payor_id", "bucket").agg(
        F.count(F.lit(1)).alias("open_transactions"), exact_sum("amount").alias("open_balance")
    )


def ar_aging_buckets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return build_ar_aging_buckets(silver.silver_transactions(spark, root), as_of)


def build_payment_lag_by_payor(t: DataFrame) -> DataFrame:
    """Days from service to payment. The lower median is the exact value at
    position ceil(n/2); its aggregate keeps a count per distinct lag, which is
    bounded by the range of lags, not by the number of rows."""
    rows = clean(t).where(F.col("paid_date").isNotNull()).withColumn(
        "lag_days", F.datediff("paid_date", "service_date")
    )
    return rows.groupBy("payor_id", KEY, "line_of_business").agg(
        F.count(F.lit(1)).alias("paid_transactions"),
        F.avg(F.col("lag_days").cast("double")).alias("mean_lag_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)").cast("int").alias("median_lag_days"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag_days") < 0, 1)).alias("negative_lags"),
    )


def payment_lag_by_payor(spark: SparkSession, root: str) -> DataFrame:
    return build_payment_lag_by_payor(silver.silver_transactions(spark, root))


def _monthly_provider_billed(t: DataFrame) -> DataFrame:
    rows = clean(t).withColumn("report_month", report_month("service_date"))
    return rows.groupBy(KEY, "report_month", "provider_id").agg(_money_sum("amount").alias("_billed"))


def build_top_providers_by_billed(t: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-billing providers per hospital and month (a top-k
    report, so the limit is the feature)."""
    billed = _monthly_provider_billed(t)
    group = Window.partitionBy(KEY, "report_month")
    ranked = billed.withColumn(
        "rank", F.row_number().over(group.orderBy(F.desc("_billed"), F.asc("provider_id"))).cast("int")
    ).withColumn("_total", F.sum("_billed").over(group))
    return ranked.where(F.col("rank") <= k).select(
        KEY, "report_month", "rank", "provider_id", F.col("_billed").cast("double").alias("billed"),
        safe_divide(F.col("_billed").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def top_providers_by_billed(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return build_top_providers_by_billed(silver.silver_transactions(spark, root), k)


def build_provider_month_over_month(t: DataFrame) -> DataFrame:
    billed = _monthly_provider_billed(t)
    w = Window.partitionBy("provider_id", KEY).orderBy("report_month")
    prev_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("report_month"), F.lit("-01"))), -1), "yyyy-MM")
    out = (
        billed.withColumn("_lag_month", F.lag("report_month").over(w))
        .withColumn("_lag_billed", F.lag("_billed").over(w))
        .withColumn("active_months", F.row_number().over(w).cast("int"))
    )
    prev = F.when(F.col("_lag_month") == prev_month, F.col("_lag_billed"))
    out = out.withColumn("_prev", prev)
    change = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(None)).otherwise(
        (F.col("_billed") - F.col("_prev")).cast("double") * 100.0 / F.col("_prev").cast("double")
    )
    return out.select(
        "provider_id", KEY, "report_month", F.col("_billed").cast("double").alias("billed"),
        F.col("_prev").cast("double").alias("prev_month_billed"), change.alias("change_pct"), "active_months",
    )


def provider_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return build_provider_month_over_month(silver.silver_transactions(spark, root))


def build_claim_transaction_reconciliation(claims: DataFrame, t: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Each claim's amount against the exact sum of its transactions.

    Transactions are aggregated per claim before the full outer join.
    """
    c = clean(claims).select("claim_id", KEY, "claim_amount").withColumn("_has_claim", F.lit(True))
    sums = clean(t).groupBy("claim_id", KEY).agg(
        _money_sum("amount").alias("_tx"), F.count(F.lit(1)).alias("transactions")
    )
    joined = c.join(sums, ["claim_id", KEY], "full_outer")
    diff = F.col("claim_amount").cast(MONEY) - F.col("_tx")
    status = (
        F.when(F.col("_has_claim").isNull(), F.lit("NO_CLAIM"))
        .when(F.col("transactions").isNull(), F.lit("NO_TRANSACTIONS"))
        .when(F.abs(diff) <= F.lit(tolerance), F.lit("MATCH"))
        .otherwise(F.lit("MISMATCH"))
    )
    return joined.select(
        "claim_id", KEY, "claim_amount", F.col("_tx").cast("double").alias("transactions_amount"),
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        diff.cast("double").alias("difference"), status.alias("status"),
    )


def claim_transaction_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_claim_transaction_reconciliation(s.claims, s.transactions)


def build_department_revenue_share(analytics: DataFrame) -> DataFrame:
    group = Window.partitionBy("report_month", KEY)
    total = F.sum(F.col("total_revenue").cast("decimal(38,6)")).over(group)
    share = F.when(F.col("total_revenue").isNull() | total.isNull() | (total == 0), F.lit(None)).otherwise(
        F.col("total_revenue") / total.cast("double")
    )
    order = group.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("dept_id").asc_nulls_last(),
                          F.col("dept_name").asc_nulls_last())
    return analytics.select(
        "dept_id", "dept_name", "report_month", KEY, "total_revenue",
        share.alias("share"), F.row_number().over(order).cast("int").alias("rank"),
    )


def department_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return build_department_revenue_share(gold.department_analytics(spark, root))


# ---------------------------------------------------------------- point in time

def build_patient_history_as_of(t: DataFrame, patients: DataFrame) -> DataFrame:
    """Patient attributes valid at each clean transaction's service date.

    A join on (patient, source) with the interval as a residual condition.
    Each version is one row whatever time it covers, so the patient side is as
    small as the history itself, and a patient with a large share of
    transactions is split by adaptive skew handling.
    """
    versions = patients.where(~F.col("_is_quarantined")).select(
        F.col("patient_id").alias("_pid"), F.col(KEY).alias("_src"),
        F.col("effective_from").alias("version_effective_from"), F.col("effective_to").alias("_to"),
        "first_name", "last_name", "address", "phone_number", F.col("is_current").alias("is_current_version"),
    )
    facts = clean(t).select(
        "transaction_id", KEY, "patient_id", "service_date",
        F.timestamp_seconds(F.unix_date("service_date").cast("bigint") * 86400).alias("_t"),
    )
    cond = (
        (facts["patient_id"] == versions["_pid"]) & (facts[KEY] == versions["_src"])
        & (versions["version_effective_from"] <= facts["_t"])
        & (versions["_to"].isNull() | (versions["_to"] > facts["_t"]))
    )
    joined = facts.join(versions, cond, "left")
    return joined.select(
        "transaction_id", KEY, "patient_id", "service_date", "version_effective_from", "first_name",
        "last_name", "address", "phone_number", "is_current_version",
    )


def patient_history_as_of(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_patient_history_as_of(s.transactions, s.patients)


# ---------------------------------------------------------------- claims

def build_claim_status_timeline(bronze: DataFrame) -> DataFrame:
    """Status sequence of each claim across file revisions.

    Revisions are first counted per (claim, day, trimmed status), so the
    sequencing window sees one row per distinct day and status however many
    copies a claim has; equal neighbours would merge anyway.
    """
    key = [KEY, "claimid"]
    rows = bronze.where(F.col("claimid").isNotNull()).select(
        *key, iso_date("modifieddate").alias("_day"), F.trim("claimstatus").alias("_status"))
    steps = rows.groupBy(*key, "_day", "_status").agg(F.count(F.lit(1)).alias("_rows"))
    order = [F.col("_day").asc_nulls_last(), F.col("_status").asc_nulls_last()]
    steps = steps.withColumn("_seq", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    non_null = Window.partitionBy(*key, F.col("_status").isNull()).orderBy("_seq")
    steps = steps.withColumn("_prev_status", F.lag("_status").over(non_null))
    keep = F.col("_status").isNotNull() & (
        F.col("_prev_status").isNull() | (F.col("_prev_status") != F.col("_status"))
    )
    out = steps.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.when(keep, F.struct("_seq", "_status")))).alias("_seqs"),
        F.sum("_rows").alias("revisions"),
        F.min("_day").alias("first_modified"),
        F.max("_day").alias("last_modified"),
        F.max_by("_status", "_seq").alias("final_status"),
    )
    decided = F.coalesce(F.lower("final_status").isin("approved", "denied"), F.lit(False))
    return out.select(
        "claimid", KEY, F.transform("_seqs", lambda s: s["_status"]).alias("statuses"),
        F.col("revisions").cast("bigint"), "first_modified", "last_modified", "final_status",
        decided.alias("decided"),
        F.datediff("last_modified", "first_modified").cast("int").alias("days_to_final"),
    )


def claim_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    return build_claim_status_timeline(build_bronze_claims(read_raw(spark, root, "claim_files")))


def build_claim_denial_rate_by_payor(claims: DataFrame) -> DataFrame:
    status = F.lower(F.trim("claim_status"))
    out = clean(claims).groupBy("payor_id", "payor_type", KEY).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(status == "approved", 1)).alias("approved"),
        F.count(F.when(status == "denied", 1)).alias("denied"),
        F.count(F.when(status == "pending", 1)).alias("pending"),
    )
    decided = F.col("approved") + F.col("denied")
    return out.withColumn(
        "other_status", F.col("claims") - decided - F.col("pending")
    ).withColumn(
        "denial_rate", F.when(decided == 0, F.lit(None)).otherwise(F.col("denied") / decided).cast("double")
    )


def claim_denial_rate_by_payor(spark: SparkSession, root: str) -> DataFrame:
    return build_claim_denial_rate_by_payor(silver.silver_claims(spark, root))


# ---------------------------------------------------------------- leakage

def build_unbilled_encounters(encounters: DataFrame, t: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean encounters on or before ``as_of`` that no clean billing line
    references: visits that may never have been billed.

    The transaction side is reduced to its distinct encounter keys before the
    anti-join, so the shuffle carries one row per billed encounter.
    """
    billed = clean(t).select("encounter_id", KEY).distinct()
    visits = clean(encounters).where(F.col("encounter_date") <= F.lit(as_of))
    open_visits = visits.join(billed, ["encounter_id", KEY], "left_anti")
    return open_visits.select(
        "encounter_id", KEY, "patient_id", "dept_id", "provider_id", "encounter_type", "encounter_date",
        F.datediff(F.lit(as_of), "encounter_date").alias("days_unbilled"),
    )


def unbilled_encounters(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = SilverTables(spark, root)
    return build_unbilled_encounters(s.encounters, s.transactions, as_of)
