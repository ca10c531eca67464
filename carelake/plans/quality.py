"""Data-quality reports over raw and silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import schemas
from carelake.functions.columns import epoch_ms_to_date, iso_date, row_prints
from carelake.functions.sources import source_from_path
from carelake.plans import silver
from carelake.plans.bronze import build_bronze_claims
from carelake.plans.gold import SilverTables
from carelake.sources.tables import read_raw

KEY = "_source_system"


def _non_null(names_and_flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in the given order."""
    arr = F.array(*[F.when(flag, F.lit(name)) for name, flag in names_and_flags])
    return F.filter(arr, lambda x: x.isNotNull())


# ---------------------------------------------------------------- quarantine

def build_quarantine_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and quarantined rows per silver table and hospital.

    ``tables`` maps table names to silver DataFrames; type-2 tables must be
    given as their current versions. Tables without a source column count
    under 'shared'.
    """
    parts = []
    for name, df in tables.items():
        source = F.col(KEY) if KEY in df.columns else F.lit(schemas.SHARED)
        parts.append(df.select(F.lit(name).alias("table_name"), source.alias(KEY), "_is_quarantined"))
    stacked = reduce(DataFrame.unionByName, parts)
    out = stacked.groupBy("table_name", KEY).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("_is_quarantined"), 1)).alias("quarantined_rows"),
    )
    return out.withColumn("quarantined_share", F.col("quarantined_rows") / F.col("total_rows"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_quarantine_summary({
        "departments": s.departments,
        "cpt_codes": s.cpt_codes,
        "claim_data": s.claims,
        "providers": s.providers.where(F.col("is_current")),
        "patients": s.patients.where(F.col("is_current")),
        "encounters": s.encounters,
        "transactions": s.transactions,
    })


# Silver transaction columns whose NULL-ness equals that of each required
# source column (keys keep NULL when prefixed, dates when decoded).
TRANSACTION_REQUIRED_TO_SILVER = {
    "deptid": "dept_id", "providerid": "provider_id", "claimid": "claim_id", "patientid": "patient_id",
    "encounterid": "encounter_id", "medicareid": "medicare_id", "medicaidid": "medicaid_id",
    "payorid": "payor_id", "icdcode": "icd_code", "procedurecode": "procedure_code",
    "visittype": "visit_type", "lineofbusiness": "line_of_business", "amounttype": "amount_type",
    "amount": "amount", "servicedate": "service_date", "visitdate": "visit_date",
}


def build_quarantined_transactions(t: DataFrame) -> DataFrame:
    """Quarantined transactions with the required source fields they lack."""
    missing = _non_null([
        (raw, F.col(silver_col).isNull())
        for raw, silver_col in ((r, TRANSACTION_REQUIRED_TO_SILVER[r]) for r in schemas.REQUIRED_TRANSACTION_COLUMNS)
    ])
    return (
        t.where(F.col("_is_quarantined"))
        .select("transaction_id", KEY, "service_date", missing.alias("missing_fields"))
        .withColumn("missing_count", F.size("missing_fields").cast("int"))
    )


def quarantined_transactions(spark: SparkSession, root: str) -> DataFrame:
    return build_quarantined_transactions(silver.silver_transactions(spark, root))


# ---------------------------------------------------------------- raw tables

def raw_tables_with_source(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, Column]]:
    """Each raw input table with the expression of its source."""
    claims = read_raw(spark, root, "claim_files")
    return {
        "hosp_departments": (read_raw(spark, root, "hosp_departments"), F.col("datasource")),
        "hosp_providers": (read_raw(spark, root, "hosp_providers"), F.col("datasource")),
        "patients_a": (read_raw(spark, root, "patients_a"), F.lit(schemas.HOSPITAL_A.name)),
        "patients_b": (read_raw(spark, root, "patients_b"), F.lit(schemas.HOSPITAL_B.name)),
        "hosp_encounters": (read_raw(spark, root, "hosp_encounters"), F.col("datasource")),
        "hosp_transactions": (read_raw(spark, root, "hosp_transactions"), F.col("datasource")),
        "claim_files": (claims, source_from_path("source_file")),
        "cpt_files": (read_raw(spark, root, "cpt_files"), F.lit(schemas.SHARED)),
    }


def build_duplicate_row_report(tables: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Total, distinct and repeated rows per raw table and source.

    Each table is grouped once on fingerprints of its rows (map-side combined), so
    that no task holds whole rows; then the group counts are summed per source.
    """
    parts = []
    for name, (df, source) in tables.items():
        cols = [c for c in df.columns if c != "source_file"]
        prints = df.select(source.alias("source"), *row_prints(cols))
        grouped = prints.groupBy("source", "_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            grouped.groupBy("source").agg(
                F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
            ).withColumn("table_name", F.lit(name))
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "source", F.col("total_rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return build_duplicate_row_report(raw_tables_with_source(spark, root))


def _conflicts(df: DataFrame, table: str, source: str, key: str, modified: Column) -> DataFrame:
    """Keys with two or more distinct rows, and which columns differ.

    A column differs when its non-NULL values are not all equal, or when it
    mixes NULL and non-NULL values. Computed with min/max/count aggregates so
    the whole check is one partial-plus-final aggregation.
    """
    compare = [c for c in df.columns if c != "landing_date"]
    distinct_rows = df.select(*compare).dropDuplicates()
    tracked = [c for c in compare if c not in (source, key, "modifieddate")]
    aggs = [F.count(F.lit(1)).alias("versions"), F.min(modified).alias("first_modified"),
            F.max(modified).alias("last_modified")]
    for c in tracked:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_cnt_{c}")]
    grouped = distinct_rows.where(F.col(key).isNotNull()).groupBy(source, key).agg(*aggs)
    grouped = grouped.where(F.col("versions") >= 2)
    changed = _non_null([
        (c, (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
         | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("versions"))))
        for c in sorted(tracked)
    ])
    return grouped.select(
        F.lit(table).alias("table_name"), F.col(source).alias("source"),
        F.col(key).cast("string").alias("key_value"), F.col("versions").cast("bigint"),
        "first_modified", "last_modified", changed.alias("changed_columns"),
    )


def build_key_conflict_report(transactions: DataFrame, encounters: DataFrame, bronze_claims: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        _conflicts(transactions, "hosp_transactions", "datasource", "transactionid", epoch_ms_to_date("modifieddate")),
        _conflicts(encounters, "hosp_encounters", "datasource", "encounterid", epoch_ms_to_date("modifieddate")),
        _conflicts(bronze_claims, "claims", KEY, "claimid", iso_date("modifieddate")),
    ])


def key_conflict_report(spark: SparkSession, root: str) -> DataFrame:
    return build_key_conflict_report(
        read_raw(spark, root, "hosp_transactions"),
        read_raw(spark, root, "hosp_encounters"),
        build_bronze_claims(read_raw(spark, root, "claim_files")),
    )


def build_late_arriving_rows(tables: dict[str, tuple[DataFrame, Column]], max_lag_days: int = 3) -> DataFrame:
    """Rows landing more than ``max_lag_days`` after their modification, per
    table, source and landing month."""
    parts = []
    for name, (df, source) in tables.items():
        parts.append(
            df.where(F.col("modifieddate").isNotNull()).select(
                F.lit(name).alias("table_name"), source.alias("source"),
                F.date_format("landing_date", "yyyy-MM").alias("landing_month"),
                F.datediff("landing_date", epoch_ms_to_date("modifieddate")).alias("lag_days"),
            )
        )
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("table_name", "source", "landing_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("lag_days") > max_lag_days, 1)).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def late_arriving_rows(spark: SparkSession, root: str, max_lag_days: int = 3) -> DataFrame:
    t = raw_tables_with_source(spark, root)
    incremental = {k: t[k] for k in ("hosp_transactions", "hosp_encounters", "patients_a", "patients_b")}
    return build_late_arriving_rows(incremental, max_lag_days)


# ---------------------------------------------------------------- orphans

def build_orphan_fact_keys(s: SilverTables) -> DataFrame:
    """Clean transactions whose foreign keys find no usable dimension row.

    Facts are first reduced to one row per (key, source) with their count and
    exact amount (a partial aggregate), so the anti-joins move key summaries,
    not transactions.
    """
    t = s.transactions.where(~F.col("_is_quarantined"))
    dims = {
        "departments": ("dept_id", s.departments.where(~F.col("_is_quarantined")), "dept_id", True),
        "providers": ("provider_id", s.providers.where(F.col("is_current") & ~F.col("_is_quarantined")),
                      "provider_id", True),
        "patients": ("patient_id", s.patients.where(F.col("is_current") & ~F.col("_is_quarantined")),
                     "patient_id", True),
        "encounters": ("encounter_id", s.encounters.where(~F.col("_is_quarantined")), "encounter_id", True),
        "claims": ("claim_id", s.claims.where(~F.col("_is_quarantined")), "claim_id", True),
        "cpt_codes": ("procedure_code", s.cpt_codes.where(~F.col("_is_quarantined")), "cpt_codes", False),
    }
    parts = []
    for name, (fact_col, dim, dim_col, scoped) in dims.items():
        summary = t.groupBy(F.col(fact_col).alias("missing_key"), KEY).agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.col("amount").cast("decimal(18,6)")).alias("_amount"),
        )
        keys = ["missing_key", KEY] if scoped else ["missing_key"]
        dim_keys = dim.select(F.col(dim_col).alias("missing_key"), *([KEY] if scoped else [])).distinct()
        orphans = summary.join(dim_keys, keys, "left_anti")
        parts.append(orphans.select(
            F.lit(name).alias("dimension"), KEY, "missing_key", "transactions",
            F.col("_amount").cast("double").alias("amount"),
        ))
    return reduce(DataFrame.unionByName, parts)


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    return build_orphan_fact_keys(SilverTables(spark, root))


# ---------------------------------------------------------------- history

def _history_problems(df: DataFrame, table: str, key: str) -> DataFrame:
    w = Window.partitionBy(key, KEY).orderBy("effective_from")
    versions = df.select(key, KEY, "is_current", "effective_from", "effective_to").withColumn(
        "_next_from", F.lead("effective_from").over(w)
    ).withColumn("_is_last", F.lead("effective_from").over(w).isNull() & F.lit(True))
    per_key = versions.groupBy(key, KEY).agg(
        F.count(F.when(F.col("is_current"), 1)).alias("_current"),
        F.max(
            F.when(F.col("_next_from").isNotNull()
                   & ~F.col("effective_to").eqNullSafe(F.col("_next_from")), 1).otherwise(0)
        ).alias("_gap"),
        F.max(F.when(F.col("effective_to").isNull() & F.col("_next_from").isNotNull(), 1).otherwise(0))
        .alias("_open_not_last"),
    )
    problems = F.array(
        F.when(F.col("_current") == 0, F.lit("NO_CURRENT")),
        F.when(F.col("_current") > 1, F.lit("MANY_CURRENT")),
        F.when(F.col("_gap") == 1, F.lit("GAP_OR_OVERLAP")),
        F.when(F.col("_open_not_last") == 1, F.lit("OPEN_NOT_LAST")),
    )
    return per_key.select(
        F.lit(table).alias("table_name"), F.col(key).alias("entity_id"), KEY,
        F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem"),
    )


def build_scd2_history_check(providers: DataFrame, patients: DataFrame) -> DataFrame:
    """Type-2 invariants: one current version, abutting intervals, the open
    version last. Empty for correct histories."""
    return _history_problems(providers, "providers", "provider_id").unionByName(
        _history_problems(patients, "patients", "patient_id")
    )


def scd2_history_check(spark: SparkSession, root: str) -> DataFrame:
    s = SilverTables(spark, root)
    return build_scd2_history_check(s.providers, s.patients)


PATIENT_ATTRIBUTES = (
    "ssn_hash", "date_of_birth", "first_name", "last_name", "middle_name", "phone_number", "address", "gender",
)


def build_patient_version_history(patients: DataFrame) -> DataFrame:
    """For each later patient version, the attributes that changed (NULL and
    '' count as equal)."""
    w = Window.partitionBy("patient_id", KEY).orderBy("effective_from")

    def norm(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    v = patients.select("patient_id", KEY, "effective_from", *[norm(c).alias(c) for c in PATIENT_ATTRIBUTES])
    v = v.withColumn("version_no", F.row_number().over(w))
    for c in PATIENT_ATTRIBUTES:
        v = v.withColumn(f"_prev_{c}", F.lag(c).over(w))
    changed = _non_null([(c, F.col(c) != F.col(f"_prev_{c}")) for c in PATIENT_ATTRIBUTES])
    return v.where(F.col("version_no") >= 2).select(
        "patient_id", KEY, F.col("version_no").cast("int"), "effective_from", changed.alias("changed_columns")
    )


def patient_version_history(spark: SparkSession, root: str) -> DataFrame:
    return build_patient_version_history(silver.silver_patients(spark, root))


def _sorted_names(name: Column) -> Column:
    """Distinct names sorted by code point, NULL last."""
    pairs = F.array_sort(F.collect_set(F.struct(name.isNull().alias("n"), name.alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def build_department_name_changes(raw_departments: DataFrame) -> DataFrame:
    """Departments added, removed or renamed between consecutive full
    extracts of each hospital."""
    extracts = raw_departments.select("datasource", "landing_date").distinct()
    w = Window.partitionBy("datasource").orderBy("landing_date")
    extracts = extracts.withColumn("_prev_day", F.lag("landing_date").over(w))
    names = raw_departments.groupBy("datasource", "landing_date", "deptid").agg(_sorted_names(F.col("name")).alias("names"))
    pairs = F.broadcast(extracts.where(F.col("_prev_day").isNotNull()))
    current = names.join(pairs, ["datasource", "landing_date"]).select(
        "datasource", "landing_date", "deptid", F.col("names").alias("new_names"), "_prev_day")
    previous = names.join(
        pairs.select("datasource", F.col("landing_date").alias("_day"), F.col("_prev_day").alias("landing_date")),
        ["datasource", "landing_date"],
    ).select("datasource", F.col("_day").alias("landing_date"), "deptid", F.col("names").alias("old_names"))
    joined = current.join(previous, ["datasource", "landing_date", "deptid"], "full_outer")
    empty = F.array().cast("array<string>")
    change = (
        F.when(F.col("old_names").isNull(), F.lit("ADDED"))
        .when(F.col("new_names").isNull(), F.lit("REMOVED"))
        .when(F.col("old_names") != F.col("new_names"), F.lit("RENAMED"))
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "datasource", "deptid", "landing_date", "change",
        F.coalesce("old_names", empty).alias("old_names"), F.coalesce("new_names", empty).alias("new_names"),
    )


def department_name_changes(spark: SparkSession, root: str) -> DataFrame:
    return build_department_name_changes(read_raw(spark, root, "hosp_departments"))
