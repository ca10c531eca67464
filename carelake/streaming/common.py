"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def with_batch_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty typed table so the first micro-batch can read it."""
    spark.createDataFrame([], with_batch_schema(schema)).write.mode("append").partitionBy(BATCH).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(with_batch_schema(schema)).parquet(path)


def earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """State written by micro-batches before ``batch_id`` (partition-pruned)."""
    return read_table(spark, path, schema).where(F.col(BATCH) < F.lit(batch_id))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this micro-batch's partition only."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files landing in ``path``, oldest first, a few per micro-batch; None: all that are there."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def start(df: DataFrame, handler, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now stream to consume its backlog; re-raise its
    failure if it stopped on one."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
