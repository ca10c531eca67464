"""Streaming upsert of claim revisions.

Each micro-batch of claim-file rows is tagged and de-duplicated as bronze
does, and reduced to one row per claim as silver does. The upsert is merged
on read: every micro-batch appends its reduced rows to a log partitioned by
batch id, and the current table takes, per claim, the values of the latest
batch and ``src_claim_id``/``created_at`` of the first. Appending never
rewrites stored data, and reading is one aggregation per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import schemas
from carelake.functions.columns import iso_date, nulls_last_key
from carelake.plans.bronze import build_bronze_claims
from carelake.plans.silver import CLAIM_TIE_ORDER, conform_claims
from carelake.streaming.common import BATCH, create_table, file_stream, read_table, run_to_completion, start, write_batch

KEY = ["claim_id", "_source_system"]
LOG = T.StructType(list(schemas.SILVER_CLAIMS.fields) + [
    T.StructField("_first_src_claim_id", T.StringType()), T.StructField("_first_created_at", T.TimestampType()),
])


def reduce_batch(rows: DataFrame) -> DataFrame:
    """One row per claim: values of the newest day's smallest row; first
    values from the earliest day's smallest row (its earliest arrival)."""
    bronze = build_bronze_claims(rows).withColumn("_day", iso_date("modifieddate"))
    key = ["claimid", "_source_system"]
    latest = Window.partitionBy(*key).orderBy(F.col("_day").desc_nulls_last(), *nulls_last_key(CLAIM_TIE_ORDER))
    first = Window.partitionBy(*key).orderBy(F.col("_day").asc_nulls_last(), *nulls_last_key(CLAIM_TIE_ORDER))
    ranked = bronze.withColumn("_last_rn", F.row_number().over(latest)).withColumn(
        "_first_rn", F.row_number().over(first))
    conformed_cols = schemas.SILVER_CLAIMS.fieldNames()
    winners = conform_claims(ranked.where(F.col("_last_rn") == 1))
    firsts = conform_claims(ranked.where(F.col("_first_rn") == 1)).select(
        "src_claim_id", "_source_system", F.col("src_claim_id").alias("_first_src_claim_id"),
        F.col("created_at").alias("_first_created_at"))
    joined = winners.join(
        firsts, winners["src_claim_id"].eqNullSafe(firsts["src_claim_id"])
        & (winners["_source_system"] == firsts["_source_system"]))
    return joined.select(*[winners[c] for c in conformed_cols], "_first_src_claim_id", "_first_created_at")


def make_handler(log_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce_batch(batch), log_path, batch_id)

    return handle


def run_claims_stream(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                      files_per_trigger: int | None = 1, name: str = "claims_stream") -> str:
    create_table(spark, log_path, LOG)
    stream = file_stream(spark, source, schemas.RAW_CLAIM_FILE_ROWS, files_per_trigger)
    run_to_completion(start(stream, make_handler(log_path), checkpoint, name))
    return log_path


def current_claims(spark: SparkSession, log_path: str) -> DataFrame:
    """The upserted claim table: latest values, first id and creation time.

    NULL claim ids of a hospital fold into one row, as in silver.
    """
    log = read_table(spark, log_path, LOG)
    values = [c for c in schemas.SILVER_CLAIMS.fieldNames() if c not in KEY]
    agg = log.groupBy(*KEY).agg(
        F.max_by(F.struct(*values), BATCH).alias("_last"),
        F.min_by(F.struct("_first_src_claim_id", "_first_created_at"), BATCH).alias("_first"),
    )
    out = agg.select(*KEY, "_last.*", "_first.*")
    return out.withColumn("src_claim_id", F.col("_first_src_claim_id")).withColumn(
        "created_at", F.col("_first_created_at")
    ).select(*schemas.SILVER_CLAIMS.fieldNames())
