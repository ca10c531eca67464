"""Schemas of the raw, silver and registry tables, and the source systems.

A source system is a description, not code: adding a hospital means adding a
``SourceSystem`` entry, never a new query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceSystem:
    """How one hospital's keys are namespaced in silver.

    ``prefix`` is prepended to raw keys (``DEPT007`` -> ``HA-DEPT007``).
    ``patient_marker`` is the hospital's own patient-id marker, replaced by the
    prefix (``HOSP1000000481`` -> ``HA-000000481``). ``provider_marker`` and
    ``provider_tag`` rewrite the provider dimension's ids (``H1-PRV1`` ->
    ``HA-PRV1``). ``file_marker`` identifies the hospital's claim files.
    ``patient_columns`` maps the hospital's patient column names to the model.
    """

    name: str
    prefix: str
    patient_marker: str
    provider_marker: str
    provider_tag: str
    file_marker: str
    patient_columns: dict = field(default_factory=dict)


PATIENT_MODEL_COLUMNS = {
    "patientid": "patientid",
    "firstname": "firstname",
    "lastname": "lastname",
    "middlename": "middlename",
}

HOSPITAL_A = SourceSystem(
    name="hospital_a",
    prefix="HA-",
    patient_marker="HOSP1",
    provider_marker="H1",
    provider_tag="HA",
    file_marker="hospital1",
    patient_columns=PATIENT_MODEL_COLUMNS,
)

HOSPITAL_B = SourceSystem(
    name="hospital_b",
    prefix="HB-",
    patient_marker="HOSP2",
    provider_marker="H2",
    provider_tag="HB",
    file_marker="hospital2",
    patient_columns={
        "id": "patientid",
        "f_name": "firstname",
        "l_name": "lastname",
        "m_name": "middlename",
    },
)

SOURCES: tuple[SourceSystem, ...] = (HOSPITAL_A, HOSPITAL_B)

# Claim files whose path names no known hospital belong to this one.
DEFAULT_FILE_SOURCE = HOSPITAL_B

SHARED = "shared"


def source_by_name(name: str) -> SourceSystem:
    for source in SOURCES:
        if source.name == name:
            return source
    raise ValueError(f"unknown source system: {name!r}")


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' (all fields nullable)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw inputs as landed. Dates of hospital tables are epoch milliseconds.
RAW_DEPARTMENTS = _struct("datasource string, deptid string, name string, landing_date date")
RAW_PROVIDERS = _struct(
    "datasource string, providerid string, firstname string, lastname string, "
    "specialization string, deptid string, npi bigint, landing_date date"
)
RAW_PATIENTS_A = _struct(
    "patientid string, firstname string, lastname string, middlename string, ssn string, "
    "phonenumber string, gender string, dob bigint, address string, modifieddate bigint, "
    "landing_date date"
)
RAW_PATIENTS_B = _struct(
    "id string, f_name string, l_name string, m_name string, ssn string, "
    "phonenumber string, gender string, dob bigint, address string, modifieddate bigint, "
    "landing_date date"
)
RAW_ENCOUNTERS = _struct(
    "datasource string, encounterid string, patientid string, encounterdate bigint, "
    "encountertype string, providerid string, departmentid string, procedurecode int, "
    "inserteddate bigint, modifieddate bigint, landing_date date"
)
RAW_TRANSACTIONS = _struct(
    "datasource string, transactionid string, encounterid string, patientid string, "
    "providerid string, deptid string, visitdate bigint, servicedate bigint, paiddate bigint, "
    "visittype string, amount double, amounttype string, paidamount double, claimid string, "
    "payorid string, procedurecode int, icdcode string, lineofbusiness string, "
    "medicaidid string, medicareid string, insertdate bigint, modifieddate bigint, "
    "landing_date date"
)
CLAIM_COLUMNS = (
    "claimid string, transactionid string, patientid string, encounterid string, "
    "providerid string, deptid string, servicedate string, claimdate string, payorid string, "
    "claimamount double, paidamount double, claimstatus string, payortype string, "
    "deductible double, coinsurance double, copay double, insertdate string, "
    "modifieddate string"
)
RAW_CLAIM_FILE_ROWS = _struct("source_file string, " + CLAIM_COLUMNS)
CLAIM_CSV = _struct(CLAIM_COLUMNS)
BRONZE_CLAIMS = _struct(CLAIM_COLUMNS + ", _source_system string")
CPT_CSV = _struct(
    "procedure_code_category string, cpt_codes string, procedure_code_descriptions string, "
    "code_status string"
)
RAW_NPI_RESPONSES = _struct(
    "response_id bigint, npi bigint, fetched_at timestamp, http_status int, body string"
)
INGEST_CONFIG = _struct(
    "database string, datasource string, tablename string, loadtype string, "
    "watermark string, is_active string, targetpath string"
)
AUDIT_LOG = _struct(
    "data_source string, tablename string, load_type string, record_count bigint, "
    "load_timestamp timestamp, status string"
)
RUN_LOG = _struct(
    "timestamp string, event_type string, message string, datasource string, table string, "
    "run_id string"
)

# Silver tables, as the registered queries return them.
SILVER_DEPARTMENTS = _struct(
    "dept_id string, src_dept_id string, dept_name string, _source_system string, "
    "_is_quarantined boolean"
)
SILVER_CPT_CODES = _struct(
    "procedure_code_category string, cpt_codes string, procedure_code_descriptions string, "
    "code_status string, _is_quarantined boolean"
)
SILVER_CLAIMS = _struct(
    "claim_id string, src_claim_id string, transaction_id string, patient_id string, "
    "encounter_id string, provider_id string, dept_id string, service_date date, "
    "claim_date date, payor_id string, claim_amount double, paid_amount double, "
    "claim_status string, payor_type string, deductible double, coinsurance double, "
    "copay double, created_at timestamp, updated_at timestamp, _source_system string, "
    "_is_quarantined boolean"
)
SILVER_PROVIDERS = _struct(
    "provider_sk string, provider_id string, src_provider_id string, dept_id string, "
    "npi string, first_name string, last_name string, specialization string, "
    "_source_system string, _row_hash string, _is_quarantined boolean, is_current boolean, "
    "effective_from timestamp, effective_to timestamp"
)
SILVER_PATIENTS = _struct(
    "patient_sk string, patient_id string, src_patient_id string, ssn_hash string, "
    "date_of_birth date, first_name string, last_name string, middle_name string, "
    "phone_number string, address string, gender string, updated_at timestamp, "
    "_source_system string, _row_hash string, _is_quarantined boolean, is_current boolean, "
    "effective_from timestamp, effective_to timestamp"
)
SILVER_ENCOUNTERS = _struct(
    "encounter_id string, src_encounter_id string, patient_id string, dept_id string, "
    "provider_id string, encounter_type string, encounter_date date, procedure_code string, "
    "created_at timestamp, _is_quarantined boolean, _source_system string"
)
SILVER_TRANSACTIONS = _struct(
    "transaction_id string, src_transaction_id string, dept_id string, provider_id string, "
    "claim_id string, patient_id string, encounter_id string, medicare_id string, "
    "medicaid_id string, payor_id string, icd_code string, procedure_code string, "
    "visit_type string, line_of_business string, amount_type string, amount double, "
    "paid_amount double, service_date date, visit_date date, paid_date date, "
    "created_at timestamp, updated_at timestamp, _source_system string, "
    "_is_quarantined boolean"
)

# Registry snapshot columns, in output order.
NPI_SNAPSHOT = _struct(
    "npi_id string, npi_found boolean, npi_first_name string, npi_last_name string, "
    "npi_organization_name string, npi_position string, npi_last_updated string, "
    "enumeration_type string, refreshed_at string"
)

# The fields of a registry response body that the jobs read.
REGISTRY_BODY = T.StructType([
    T.StructField("result_count", T.IntegerType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("enumeration_type", T.StringType()),
        T.StructField("basic", _struct(
            "first_name string, last_name string, last_updated string, organization_name string, "
            "authorized_official_first_name string, authorized_official_last_name string, "
            "authorized_official_title_or_position string"
        )),
        T.StructField("taxonomies", T.ArrayType(_struct("desc string"))),
    ]))),
])

# Required source columns of each hospital table: a NULL in any of them
# quarantines the row (an empty string passes).
REQUIRED_TRANSACTION_COLUMNS = (
    "deptid", "providerid", "claimid", "patientid", "encounterid", "medicareid",
    "medicaidid", "payorid", "icdcode", "procedurecode", "visittype", "lineofbusiness",
    "amounttype", "amount", "servicedate", "visitdate",
)
REQUIRED_ENCOUNTER_COLUMNS = (
    "patientid", "departmentid", "providerid", "encountertype", "encounterdate",
    "procedurecode",
)
