"""Gold marts over the silver tables.

Every mart counts clean transactions (``_is_quarantined`` false) once. Facts
look up dimensions with left joins, so a fact without a usable dimension row
keeps its amount and gets NULL attributes. Money is summed in decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import exact_sum, report_month, safe_divide
from carelake.operators.lookup import lookup
from carelake.plans import silver

KEY = "_source_system"


def clean(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_is_quarantined"))


def full_name(first: str, last: str):
    """First and last name joined by a space; NULL when either is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def with_departments(t: DataFrame, d: DataFrame) -> DataFrame:
    """Add the department's name; of several clean names the smallest, so that
    every row of ``t`` stays one row."""
    names = clean(d).groupBy("dept_id", KEY).agg(F.min("dept_name").alias("dept_name"))
    return lookup(t, names, [("dept_id", "dept_id"), (KEY, KEY)], {"dept_name": "dept_name"})


def with_current_providers(t: DataFrame, p: DataFrame, take: dict) -> DataFrame:
    return lookup(
        t, p, [("provider_id", "provider_id"), (KEY, KEY)], take,
        where=F.col("is_current") & ~F.col("_is_quarantined"),
    )


def with_claims(t: DataFrame, cl: DataFrame, take: dict) -> DataFrame:
    return lookup(t, cl, [("claim_id", "claim_id"), (KEY, KEY)], take, where=~F.col("_is_quarantined"))


# ---------------------------------------------------------------- marts

def build_provider_department_charge(t: DataFrame, p: DataFrame, d: DataFrame) -> DataFrame:
    """Charged amount per provider, hospital and the transaction's department.

    The facts are summed before names are looked up: only the sums are joined.
    """
    charges = clean(t).groupBy("provider_id", "dept_id", KEY).agg(exact_sum("amount").alias("total_charge_amount"))
    charges = with_departments(charges, d)
    charges = with_current_providers(
        charges, p,
        {"first_name": "provider_first_name", "last_name": "provider_last_name",
         "specialization": "specialization"},
    )
    return charges.select(
        "provider_id", "provider_first_name", "provider_last_name",
        full_name("provider_first_name", "provider_last_name").alias("provider_full_name"),
        "specialization", "dept_id", "dept_name", KEY, "total_charge_amount",
    )


def build_patient_history(
    t: DataFrame, p: DataFrame, e: DataFrame, c: DataFrame, cl: DataFrame
) -> DataFrame:
    """One wide row per clean transaction.

    Patients, encounters and claims grow with the facts, so they are joined by
    shuffle, or broadcast by adaptive execution when measured small, as the code
    catalogue is. Narrow attributes are joined first and the long descriptions of
    codes last, as each join shuffles what the ones before it added.
    """
    facts = clean(t)
    facts = lookup(
        facts, e, [("encounter_id", "encounter_id"), (KEY, KEY)],
        {"encounter_date": "encounter_date", "encounter_type": "encounter_type"},
        where=~F.col("_is_quarantined"),
    )
    facts = with_claims(
        facts, cl, {"claim_status": "claim_status", "claim_date": "claim_date", "claim_amount": "claim_amount"}
    )
    facts = lookup(
        facts, p, [("patient_id", "patient_id"), (KEY, KEY)],
        {"ssn_hash": "ssn_hash", "date_of_birth": "date_of_birth", "first_name": "patient_first_name",
         "last_name": "patient_last_name", "phone_number": "phone_number", "gender": "gender",
         "address": "address"},
        where=F.col("is_current") & ~F.col("_is_quarantined"),
    )
    facts = lookup(
        facts, c, [("procedure_code", "cpt_codes")],
        {"procedure_code_category": "procedure_code_category",
         "procedure_code_descriptions": "procedure_description"},
        where=~F.col("_is_quarantined"),
    )
    return facts.select(
        "patient_id", "ssn_hash", "date_of_birth", "patient_first_name", "patient_last_name",
        full_name("patient_first_name", "patient_last_name").alias("patient_full_name"),
        "phone_number", "gender", "address", "encounter_id", "encounter_date", "encounter_type",
        "transaction_id", "service_date", "visit_type", "visit_date", "icd_code", "line_of_business",
        "procedure_code", "procedure_code_category", "procedure_description", "claim_id",
        "claim_status", "claim_date", "amount_type", F.col("amount").alias("transaction_amount"),
        "paid_amount", "claim_amount", KEY,
    )


def _claim_counts():
    """Distinct claims, all and approved; as both count the same column, each claim is shuffled once for them."""
    approved = F.expr("count(DISTINCT _matched_claim) FILTER (WHERE _claim_status = 'Approved')")
    return F.count_distinct("_matched_claim"), approved


def build_provider_performance(t: DataFrame, p: DataFrame, cl: DataFrame) -> DataFrame:
    """Encounters, billed amount and claim outcomes per provider and month.

    The facts are counted and summed before names are looked up: only the sums are joined.
    """
    facts = clean(t).select("provider_id", "encounter_id", "claim_id", "service_date", "amount", KEY)
    facts = with_claims(facts, cl, {"claim_id": "_matched_claim", "claim_status": "_claim_status"})
    facts = facts.withColumn("report_month", report_month("service_date"))
    total, approved = _claim_counts()
    months = facts.groupBy("provider_id", "report_month", KEY).agg(
        F.count_distinct("encounter_id").alias("total_encounters"),
        exact_sum("amount").alias("total_billed_amount"),
        total.alias("total_claims"),
        approved.alias("successful_claims"),
    )
    months = with_current_providers(
        months, p,
        {"first_name": "provider_first_name", "last_name": "provider_last_name",
         "specialization": "specialization"},
    )
    return months.select(
        "provider_id", "provider_first_name", "provider_last_name", "specialization", "report_month", KEY,
        "total_encounters", "total_billed_amount", "total_claims", "successful_claims",
        safe_divide(F.col("successful_claims") * F.lit(100.0), F.col("total_claims")).cast("double")
        .alias("claim_success_rate"),
    )


def build_department_analytics(t: DataFrame, d: DataFrame) -> DataFrame:
    """Distinct patients, distinct encounters and collected revenue per
    department and month."""
    facts = clean(t).select("dept_id", "patient_id", "encounter_id", "service_date", "paid_amount", KEY)
    months = facts.withColumn("report_month", report_month("service_date")).groupBy("dept_id", "report_month", KEY).agg(
        F.count_distinct("patient_id").alias("patient_volume"),
        F.count_distinct("encounter_id").alias("total_encounters"),
        exact_sum("paid_amount").alias("total_revenue"),
    )
    return with_departments(months, d).select(
        "dept_id", "dept_name", "report_month", KEY, "patient_volume", "total_encounters", "total_revenue"
    )


def build_financial_metrics(t: DataFrame, cl: DataFrame) -> DataFrame:
    """Revenue, billed, outstanding and claim outcomes per month, hospital and
    line of business."""
    facts = clean(t).select("claim_id", "service_date", "line_of_business", "amount", "paid_amount", KEY)
    facts = with_claims(facts, cl, {"claim_id": "_matched_claim", "claim_status": "_claim_status"})
    facts = facts.withColumn("report_month", report_month("service_date"))
    total, approved = _claim_counts()
    out = facts.groupBy("report_month", KEY, "line_of_business").agg(
        exact_sum("paid_amount").alias("total_revenue"),
        exact_sum("amount").alias("total_billed"),
        total.alias("total_claims"),
        approved.alias("successful_claims"),
    )
    return out.select(
        "report_month", KEY, "line_of_business", "total_revenue", "total_billed",
        (F.col("total_billed").cast("decimal(38,6)") - F.col("total_revenue").cast("decimal(38,6)"))
        .cast("double").alias("outstanding_balance"),
        "total_claims", "successful_claims",
        safe_divide(F.col("successful_claims") * F.lit(100.0), F.col("total_claims")).cast("double")
        .alias("claim_success_rate"),
    )


def build_gold_totals_reconciliation(
    charge: DataFrame, performance: DataFrame, departments: DataFrame, financial: DataFrame,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Billed totals must agree across the charge, performance and financial
    marts, and revenue across the department and financial marts."""
    def totals(df, col_name, alias):
        return df.groupBy(KEY).agg(F.sum(F.col(col_name).cast("decimal(38,6)")).alias(alias))

    billed = (
        totals(charge, "total_charge_amount", "left_total")
        .join(totals(financial, "total_billed", "right_total"), KEY, "full_outer")
        .join(totals(performance, "total_billed_amount", "perf_total"), KEY, "full_outer")
        .withColumn("measure", F.lit("billed"))
    )
    revenue = (
        totals(departments, "total_revenue", "left_total")
        .join(totals(financial, "total_revenue", "right_total"), KEY, "full_outer")
        .withColumn("perf_total", F.col("left_total"))
        .withColumn("measure", F.lit("revenue"))
    )
    both = billed.unionByName(revenue)

    def close(a, b):
        a = F.coalesce(a, F.lit(0)).cast("double")
        b = F.coalesce(b, F.lit(0)).cast("double")
        return F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b), F.lit(1.0))

    agrees = close(F.col("left_total"), F.col("right_total")) & close(F.col("left_total"), F.col("perf_total"))
    return both.select(
        KEY, "measure",
        F.col("left_total").cast("double").alias("left_total"),
        F.col("right_total").cast("double").alias("right_total"),
        agrees.alias("agrees"),
    )


# ---------------------------------------------------------------- readers

class SilverTables:
    """Silver tables derived from one landing root, built lazily once each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, fn):
        if name not in self._cache:
            self._cache[name] = fn(self.spark, self.root)
        return self._cache[name]

    @property
    def departments(self):
        return self._get("departments", silver.silver_departments)

    @property
    def cpt_codes(self):
        return self._get("cpt_codes", silver.silver_cpt_codes)

    @property
    def claims(self):
        return self._get("claims", silver.silver_claims)

    @property
    def providers(self):
        return self._get("providers", silver.silver_providers)

    @property
    def patients(self):
        return self._get("patients", silver.silver_patients)

    @property
    def encounters(self):
        return self._get("encounters", silver.silver_encounters)

    @property
    def transactions(self):
        return self._get("transactions", silver.silver_transactions)


def provider_department_charge(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_provider_department_charge(s.transactions, s.providers, s.departments)


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_patient_history(s.transactions, s.patients, s.encounters, s.cpt_codes, s.claims)


def provider_performance(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_provider_performance(s.transactions, s.providers, s.claims)


def department_analytics(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_department_analytics(s.transactions, s.departments)


def financial_metrics(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_financial_metrics(s.transactions, s.claims)


def gold_totals_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_gold_totals_reconciliation(
        build_provider_department_charge(s.transactions, s.providers, s.departments),
        build_provider_performance(s.transactions, s.providers, s.claims),
        build_department_analytics(s.transactions, s.departments),
        build_financial_metrics(s.transactions, s.claims),
    )
