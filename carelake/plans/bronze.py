"""Bronze: raw claim and procedure-code file rows, tagged and de-duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import schemas
from carelake.functions.sources import source_from_path
from carelake.operators.dedupe import drop_duplicate_rows
from carelake.sources.tables import read_raw


def build_bronze_claims(claim_rows: DataFrame) -> DataFrame:
    """Tag each claim row with its hospital from the file path, then drop
    exact duplicates. Tagging comes first, so equal rows of two hospitals both
    stay while equal rows of two files of one hospital collapse."""
    tagged = claim_rows.withColumn("_source_system", source_from_path("source_file"))
    return drop_duplicate_rows(tagged.select(*schemas.BRONZE_CLAIMS.fieldNames()))


def build_bronze_cpt_codes(cpt_rows: DataFrame) -> DataFrame:
    """Procedure-code rows kept as text (leading zeros intact), de-duplicated."""
    return drop_duplicate_rows(cpt_rows.select(*schemas.CPT_CSV.fieldNames()))


def bronze_claims(spark: SparkSession, root: str) -> DataFrame:
    return build_bronze_claims(read_raw(spark, root, "claim_files"))


def bronze_cpt_codes(spark: SparkSession, root: str) -> DataFrame:
    return build_bronze_cpt_codes(read_raw(spark, root, "cpt_files"))


def claim_rows_from_csv(spark: SparkSession, paths) -> DataFrame:
    """Claim CSV files read with a header and a fixed schema; the file path is
    kept as ``source_file`` for tagging."""
    df = spark.read.csv(paths, header=True, schema=schemas.CLAIM_CSV)
    return df.select(F.col("_metadata.file_path").alias("source_file"), *schemas.CLAIM_CSV.fieldNames())


def cpt_rows_from_csv(spark: SparkSession, paths) -> DataFrame:
    """Procedure-code CSV files read as text, so '00554' keeps its zeros."""
    return spark.read.csv(paths, header=True, schema=schemas.CPT_CSV)
