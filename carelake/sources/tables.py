"""Raw input tables of one landing root.

A root folder holds one Parquet dataset per raw table (``<root>/<name>.parquet``):
the hospital extracts as landed, the claim and procedure-code file rows, the
saved registry responses, the ingest list and the load audit.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake import schemas
from carelake.session import ensure_utc, limit_splits

RAW_SCHEMAS = {
    "hosp_departments": schemas.RAW_DEPARTMENTS,
    "hosp_providers": schemas.RAW_PROVIDERS,
    "patients_a": schemas.RAW_PATIENTS_A,
    "patients_b": schemas.RAW_PATIENTS_B,
    "hosp_encounters": schemas.RAW_ENCOUNTERS,
    "hosp_transactions": schemas.RAW_TRANSACTIONS,
    "claim_files": schemas.RAW_CLAIM_FILE_ROWS,
    "cpt_files": schemas.CPT_CSV,
    "npi_responses": schemas.RAW_NPI_RESPONSES,
    "npi_monthly_responses": schemas.RAW_NPI_RESPONSES,
    "ingest_config": schemas.INGEST_CONFIG,
    "load_audit": schemas.AUDIT_LOG,
}

# Patient extracts are one table per hospital with the hospital's own columns.
PATIENT_TABLES = {"hospital_a": "patients_a", "hospital_b": "patients_b"}


def landed_schema(datasource: str, tablename: str) -> T.StructType:
    """The columns of a hospital's table as landed."""
    return RAW_SCHEMAS[PATIENT_TABLES[datasource] if tablename == "patients" else f"hosp_{tablename}"]


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table, or an empty one of the same schema if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table, projected to its declared columns and order.

    Column pruning and filters applied later still reach the Parquet scan.
    """
    ensure_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    limit_splits(spark)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
