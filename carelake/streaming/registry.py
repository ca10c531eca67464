"""Latest registry lookup per NPI, maintained from the response stream.

A native streaming aggregation: the state store keeps one row per NPI with
the greatest (fetched_at, response_id) of any response and of found
responses, so state grows with the number of NPIs, not responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import schemas
from carelake.functions.registry import FOUND
from carelake.plans.registry import build_registry_response_flatten
from carelake.streaming.common import BATCH, create_table, file_stream, read_table, run_to_completion, write_batch

LATEST_SCHEMA = schemas._struct(
    "npi bigint, latest_response_id bigint, latest_fetched_at timestamp, latest_outcome string, "
    "last_found_at timestamp, found_last_updated string"
)


def latest_per_npi(flat: DataFrame) -> DataFrame:
    found = F.col("outcome") == F.lit(FOUND)
    agg = flat.groupBy("npi").agg(
        F.max(F.struct("fetched_at", "response_id", "outcome")).alias("_latest"),
        F.max(F.when(found, F.struct("fetched_at", "response_id", "last_updated"))).alias("_found"),
    )
    return agg.select(
        "npi",
        F.col("_latest.response_id").alias("latest_response_id"),
        F.col("_latest.fetched_at").alias("latest_fetched_at"),
        F.col("_latest.outcome").alias("latest_outcome"),
        F.col("_found.fetched_at").alias("last_found_at"),
        F.col("_found.last_updated").alias("found_last_updated"),
    )


def run_registry_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_trigger: int = 1, name: str = "registry_stream") -> str:
    """Aggregate the response stream in update mode; each micro-batch writes
    the NPIs it changed, and readers take each NPI's latest batch."""
    create_table(spark, table, LATEST_SCHEMA)
    stream = file_stream(spark, source, schemas.RAW_NPI_RESPONSES, files_per_trigger)
    agg = latest_per_npi(build_registry_response_flatten(stream))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    query = (
        agg.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    )
    run_to_completion(query)
    return table


def latest_lookups(spark: SparkSession, table: str) -> DataFrame:
    rows = read_table(spark, table, LATEST_SCHEMA)
    return rows.groupBy("npi").agg(F.max_by(F.struct(*LATEST_SCHEMA.fieldNames()[1:]), BATCH).alias("_r")).select(
        "npi", "_r.*")
