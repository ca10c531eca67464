"""Silver: conformed tables of both hospitals.

Each ``conform_*`` function maps raw rows to the silver model (namespaced keys,
decoded dates, hashes, quarantine flag). Each ``build_*`` function applies the
table's load strategy to all landed batches at once:

* departments -- full refresh from each hospital's latest extract;
* cpt codes and claims -- type-1 upsert (one row per key);
* providers and patients -- type-2 history, one batch per landing day;
* encounters and transactions -- append-only, the first loaded version wins.

Rows are never dropped for being incomplete: ``_is_quarantined`` flags them and
gold hides them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import schemas
from carelake.functions.columns import (
    any_null,
    date_start_utc,
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    iso_date,
    mask_ssn,
    normalise_code,
    nulls_last_key,
    row_hash,
)
from carelake.functions.sources import (
    namespaced,
    patient_key,
    patient_key_by_marker,
    provider_dimension_key,
)
from carelake.operators.dedupe import first_per_key
from carelake.operators.loads import scd2_history
from carelake.plans.bronze import build_bronze_claims, build_bronze_cpt_codes
from carelake.sources.tables import read_raw

PROVIDER_TRACKED = ("dept_id", "npi", "first_name", "last_name", "specialization")
PATIENT_TRACKED = (
    "ssn", "dob_iso", "first_name", "last_name", "middle_name", "phone_number", "address", "gender",
)
PATIENT_REQUIRED = ("date_of_birth", "first_name", "last_name", "gender")


def batch_time(landing_date: str | Column = "landing_date") -> Column:
    """Run time of a landing batch: its landing day at 00:00 UTC."""
    return date_start_utc(landing_date)


def latest_extract(df: DataFrame, group: str = "datasource", day: str = "landing_date") -> DataFrame:
    """Rows of each group's greatest landing day.

    The per-group maximum is a partial aggregate with one row per source, so
    it is broadcast back instead of windowing every row of a source into one
    task.
    """
    latest = df.groupBy(group).agg(F.max(day).alias("_latest_day"))
    joined = df.join(F.broadcast(latest), [group])
    return joined.where(F.col(day) == F.col("_latest_day")).drop("_latest_day")


# ---------------------------------------------------------------- departments

def build_silver_departments(raw_departments: DataFrame) -> DataFrame:
    """Full refresh: distinct (deptid, name) of each hospital's latest extract."""
    latest = latest_extract(raw_departments).select("deptid", "name", "datasource").distinct()
    return latest.select(
        namespaced("datasource", "deptid").alias("dept_id"),
        F.col("deptid").alias("src_dept_id"),
        F.col("name").alias("dept_name"),
        F.col("datasource").alias("_source_system"),
        any_null(["deptid", "name"]).alias("_is_quarantined"),
    )


def silver_departments(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_departments(read_raw(spark, root, "hosp_departments"))


# ---------------------------------------------------------------- cpt codes

def build_silver_cpt_codes(bronze_codes: DataFrame) -> DataFrame:
    """One row per normalised code; a code with several rows keeps the
    smallest by description, category, status (NULL last). Rows without a
    code stay once per distinct content."""
    cols = ["procedure_code_category", "cpt_codes", "procedure_code_descriptions", "code_status"]
    normal = bronze_codes.select(
        "procedure_code_category",
        normalise_code("cpt_codes").alias("cpt_codes"),
        "procedure_code_descriptions",
        "code_status",
    )
    keyed = first_per_key(
        normal.where(F.col("cpt_codes").isNotNull()),
        ["cpt_codes"],
        nulls_last_key(["procedure_code_descriptions", "procedure_code_category", "code_status"]),
    )
    unkeyed = normal.where(F.col("cpt_codes").isNull()).distinct()
    return keyed.unionByName(unkeyed).withColumn("_is_quarantined", any_null(cols))


def silver_cpt_codes(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_cpt_codes(build_bronze_cpt_codes(read_raw(spark, root, "cpt_files")))


# ---------------------------------------------------------------- claims

CLAIM_TIE_ORDER = [c for c in schemas.CLAIM_CSV.fieldNames() if c != "modifieddate"]


def latest_claim_rows(bronze: DataFrame) -> DataFrame:
    """Newest row per (claimid, source) at day precision; ties go to the
    smallest row over the other columns, NULL last. NULL claim ids of a source
    fold into one row."""
    order = [iso_date("modifieddate").desc_nulls_last(), *nulls_last_key(CLAIM_TIE_ORDER)]
    return first_per_key(bronze, ["claimid", "_source_system"], order)


def conform_claims(rows: DataFrame) -> DataFrame:
    s = "_source_system"
    return rows.select(
        namespaced(s, "claimid").alias("claim_id"),
        F.col("claimid").alias("src_claim_id"),
        namespaced(s, "transactionid").alias("transaction_id"),
        patient_key_by_marker("patientid").alias("patient_id"),
        namespaced(s, "encounterid").alias("encounter_id"),
        namespaced(s, "providerid").alias("provider_id"),
        namespaced(s, "deptid").alias("dept_id"),
        iso_date("servicedate").alias("service_date"),
        iso_date("claimdate").alias("claim_date"),
        F.col("payorid").alias("payor_id"),
        F.col("claimamount").alias("claim_amount"),
        F.col("paidamount").alias("paid_amount"),
        F.col("claimstatus").alias("claim_status"),
        F.col("payortype").alias("payor_type"),
        "deductible",
        "coinsurance",
        "copay",
        date_start_utc(iso_date("insertdate")).alias("created_at"),
        date_start_utc(iso_date("modifieddate")).alias("updated_at"),
        F.col(s),
        F.col("claimid").isNull().alias("_is_quarantined"),
    )


def build_silver_claims(bronze: DataFrame) -> DataFrame:
    """Upsert of the newest row of each claim into an empty claim table."""
    return conform_claims(latest_claim_rows(bronze))


def silver_claims(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_claims(build_bronze_claims(read_raw(spark, root, "claim_files")))


# ---------------------------------------------------------------- providers

def conform_providers(raw: DataFrame) -> DataFrame:
    """Providers in the silver model, with fingerprint and run time."""
    ds = "datasource"
    out = raw.select(
        provider_dimension_key(ds, "providerid").alias("provider_id"),
        F.col("providerid").alias("src_provider_id"),
        namespaced(ds, "deptid").alias("dept_id"),
        F.col("npi").cast("string").alias("npi"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "specialization",
        F.col(ds).alias("_source_system"),
        "landing_date",
        # raw columns in table order, for the smallest-row tie rule
        *[F.col(c).alias(f"_raw_{c}") for c in schemas.RAW_PROVIDERS.fieldNames() if c != "landing_date"],
    )
    return out.withColumn("_row_hash", row_hash(PROVIDER_TRACKED)).withColumn(
        "_is_quarantined", any_null(PROVIDER_TRACKED)
    )


def version_key(*columns: str) -> Column:
    """Deterministic surrogate key of a version: retries and replays agree."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]), 256)


PROVIDER_KEY = ["provider_id", "_source_system"]
PATIENT_KEY = ["patient_id", "_source_system"]
HISTORY_COLUMNS = ("is_current", "effective_from", "effective_to")


def provider_batches(raw_providers: DataFrame, time: Column | None = None) -> DataFrame:
    """One conformed row per provider and landing batch (the smallest row),
    with the batch run time in ``_batch_time``. Given a run ``time``, the
    rows form a single batch at that time (the newest extract's row wins)."""
    rows = conform_providers(raw_providers)
    raw_cols = [c for c in rows.columns if c.startswith("_raw_")]
    # Landed history: one batch per landing day. A run's extract: one batch.
    per = PROVIDER_KEY if time is not None else [*PROVIDER_KEY, "landing_date"]
    one = first_per_key(rows, per, [F.col("landing_date").desc_nulls_last(), *nulls_last_key(raw_cols)])
    business = [c for c in schemas.SILVER_PROVIDERS.fieldNames() if c not in HISTORY_COLUMNS + ("provider_sk",)]
    return one.select(*business, (time if time is not None else batch_time()).alias("_batch_time"))


def provider_sk(df: DataFrame) -> Column:
    return version_key("_source_system", "provider_id", "effective_from")


def build_silver_providers(raw_providers: DataFrame) -> DataFrame:
    """Type-2 provider history: each landing day is one batch, applied in
    order at its run time."""
    hist = scd2_history(provider_batches(raw_providers), PROVIDER_KEY, "_batch_time")
    hist = hist.withColumn("provider_sk", provider_sk(hist))
    return hist.select(*schemas.SILVER_PROVIDERS.fieldNames())


def silver_providers(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_providers(read_raw(spark, root, "hosp_providers"))


# ---------------------------------------------------------------- patients

PATIENT_RAW_ORDER = (
    "patientid", "firstname", "lastname", "middlename", "ssn", "phonenumber", "gender", "dob",
    "address", "modifieddate",
)


def patient_rows(raw: DataFrame, source: schemas.SourceSystem) -> DataFrame:
    """One hospital's patient extract renamed to the model's raw names."""
    renamed = raw.select(
        *[F.col(c).alias(source.patient_columns.get(c, c)) for c in raw.columns]
    )
    return renamed.withColumn("datasource", F.lit(source.name))


def conform_patients(rows: DataFrame) -> DataFrame:
    ds = "datasource"
    out = rows.select(
        patient_key(ds, "patientid").alias("patient_id"),
        F.col("patientid").alias("src_patient_id"),
        mask_ssn("ssn").alias("ssn_hash"),
        epoch_ms_to_date("dob").alias("date_of_birth"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        F.col("middlename").alias("middle_name"),
        F.col("phonenumber").alias("phone_number"),
        "address",
        "gender",
        epoch_ms_to_timestamp("modifieddate").alias("updated_at"),
        F.col(ds).alias("_source_system"),
        "landing_date",
        "ssn",
    ).withColumn("dob_iso", F.col("date_of_birth").cast("string"))
    return out.withColumn("_row_hash", row_hash(PATIENT_TRACKED)).withColumn(
        "_is_quarantined", any_null(PATIENT_REQUIRED)
    )


def patient_batches(patients_a: DataFrame, patients_b: DataFrame, time: Column | None = None) -> DataFrame:
    """One conformed row per patient and landing batch (newest modification,
    ties to the smallest row), with the batch run time in ``_batch_time``.
    Given a run ``time``, the rows form a single batch at that time. The
    clear SSN is used for the fingerprint and dropped here. Rows are chosen as
    extracted, so that digests are made and shuffled only for those kept."""
    rows = patient_rows(patients_a, schemas.HOSPITAL_A).unionByName(
        patient_rows(patients_b, schemas.HOSPITAL_B)
    )
    # Landed history: one batch per landing day. A run's extract: one batch.
    key = [patient_key("datasource", "patientid"), "datasource"]
    one = conform_patients(first_per_key(
        rows, key if time is not None else [*key, "landing_date"],
        [F.col("modifieddate").desc_nulls_last(), F.col("landing_date").desc_nulls_last(),
         *nulls_last_key(PATIENT_RAW_ORDER)],
    ))
    business = [c for c in schemas.SILVER_PATIENTS.fieldNames() if c not in HISTORY_COLUMNS + ("patient_sk",)]
    return one.select(*business, (time if time is not None else batch_time()).alias("_batch_time"))


def patient_sk(df: DataFrame) -> Column:
    return version_key("_source_system", "patient_id", "effective_from")


def build_silver_patients(patients_a: DataFrame, patients_b: DataFrame) -> DataFrame:
    """Type-2 patient history of both hospitals; the clear SSN never reaches
    silver (only its digest and the fingerprint are kept)."""
    hist = scd2_history(patient_batches(patients_a, patients_b), PATIENT_KEY, "_batch_time")
    hist = hist.withColumn("patient_sk", patient_sk(hist))
    return hist.select(*schemas.SILVER_PATIENTS.fieldNames())


def silver_patients(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_patients(read_raw(spark, root, "patients_a"), read_raw(spark, root, "patients_b"))


# ---------------------------------------------------------------- encounters

def first_loaded_version(raw: DataFrame, key: str) -> DataFrame:
    """Append-only rule over ordered batches: each key keeps the row of its
    earliest landing day; within that day the greatest modifieddate, ties to
    the smallest row (NULL last)."""
    raw_cols = [c for c in raw.columns if c not in ("landing_date",)]
    order = [
        F.col("landing_date").asc_nulls_last(),
        F.col("modifieddate").desc_nulls_last(),
        *nulls_last_key(raw_cols),
    ]
    return first_per_key(raw, ["datasource", key], order)


def conform_encounters(rows: DataFrame) -> DataFrame:
    ds = "datasource"
    return rows.select(
        namespaced(ds, "encounterid").alias("encounter_id"),
        F.col("encounterid").alias("src_encounter_id"),
        patient_key(ds, "patientid").alias("patient_id"),
        namespaced(ds, "departmentid").alias("dept_id"),
        namespaced(ds, "providerid").alias("provider_id"),
        F.col("encountertype").alias("encounter_type"),
        epoch_ms_to_date("encounterdate").alias("encounter_date"),
        F.col("procedurecode").cast("string").alias("procedure_code"),
        epoch_ms_to_timestamp("inserteddate").alias("created_at"),
        any_null(schemas.REQUIRED_ENCOUNTER_COLUMNS).alias("_is_quarantined"),
        F.col(ds).alias("_source_system"),
    )


def build_silver_encounters(raw_encounters: DataFrame) -> DataFrame:
    return conform_encounters(first_loaded_version(raw_encounters, "encounterid"))


def silver_encounters(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_encounters(read_raw(spark, root, "hosp_encounters"))


# ---------------------------------------------------------------- transactions

def conform_transactions(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Transactions in the silver model; ``keep`` names raw columns carried
    along unchanged (for example ``landing_date``)."""
    ds = "datasource"
    return rows.select(
        namespaced(ds, "transactionid").alias("transaction_id"),
        F.col("transactionid").alias("src_transaction_id"),
        namespaced(ds, "deptid").alias("dept_id"),
        namespaced(ds, "providerid").alias("provider_id"),
        namespaced(ds, "claimid").alias("claim_id"),
        patient_key(ds, "patientid").alias("patient_id"),
        namespaced(ds, "encounterid").alias("encounter_id"),
        F.col("medicareid").alias("medicare_id"),
        F.col("medicaidid").alias("medicaid_id"),
        F.col("payorid").alias("payor_id"),
        F.col("icdcode").alias("icd_code"),
        F.col("procedurecode").cast("string").alias("procedure_code"),
        F.col("visittype").alias("visit_type"),
        F.col("lineofbusiness").alias("line_of_business"),
        F.col("amounttype").alias("amount_type"),
        "amount",
        F.col("paidamount").alias("paid_amount"),
        epoch_ms_to_date("servicedate").alias("service_date"),
        epoch_ms_to_date("visitdate").alias("visit_date"),
        epoch_ms_to_date("paiddate").alias("paid_date"),
        epoch_ms_to_timestamp("insertdate").alias("created_at"),
        epoch_ms_to_timestamp("modifieddate").alias("updated_at"),
        F.col(ds).alias("_source_system"),
        any_null(schemas.REQUIRED_TRANSACTION_COLUMNS).alias("_is_quarantined"),
        *keep,
    )


def build_silver_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Append-only transactions: a later paid version of a line never
    replaces the first loaded one."""
    return conform_transactions(first_loaded_version(raw_transactions, "transactionid"))


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_transactions(read_raw(spark, root, "hosp_transactions"))
