"""Streaming loads of landed transactions.

Micro-batches of raw transaction rows (one or more landing days each) are
conformed by the silver rules and appended to the conformed table when their
key is not stored yet; the first loaded version wins across batches, and
within a batch the earliest landing day wins. Two derived states can be kept
beside it: department revenue (distinct patients and encounters per
department and month, plus partial revenue sums) and daily billed amounts with
a lateness cut-off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import schemas
from carelake.functions.columns import MONEY, report_month
from carelake.plans.silver import conform_transactions, first_loaded_version
from carelake.streaming.common import (
    BATCH, create_table, earlier, file_stream, read_table, run_to_completion, start, write_batch,
)

KEY = ["transaction_id", "_source_system"]
APPENDED = T.StructType(list(schemas.SILVER_TRANSACTIONS.fields) + [T.StructField("landing_date", T.DateType())])
GROUP = ["dept_id", "report_month", "_source_system"]
PATIENT_PAIRS = T.StructType([T.StructField(c, T.StringType()) for c in GROUP + ["patient_id"]])
ENCOUNTER_PAIRS = T.StructType([T.StructField(c, T.StringType()) for c in GROUP + ["encounter_id"]])
REVENUE_PARTS = T.StructType([T.StructField(c, T.StringType()) for c in GROUP] + [
    T.StructField("revenue", T.DecimalType(28, 6)), T.StructField("paid_rows", T.LongType())])
LATE_PARTS = T.StructType([
    T.StructField("_source_system", T.StringType()), T.StructField("service_date", T.DateType()),
    T.StructField("accepted_rows", T.LongType()), T.StructField("billed", T.DecimalType(28, 6)),
    T.StructField("dropped_rows", T.LongType()),
])


@dataclass
class TransactionStreamTables:
    """Folders of the conformed table and its optional derived states."""

    root: str

    @property
    def appended(self) -> str:
        return f"{self.root}/transactions"

    @property
    def patients(self) -> str:
        return f"{self.root}/department_patients"

    @property
    def encounters(self) -> str:
        return f"{self.root}/department_encounters"

    @property
    def revenue(self) -> str:
        return f"{self.root}/department_revenue"

    @property
    def late(self) -> str:
        return f"{self.root}/daily_billed"

    def create(self, spark: SparkSession, revenue: bool, late: bool) -> None:
        create_table(spark, self.appended, APPENDED)
        if revenue:
            create_table(spark, self.patients, PATIENT_PAIRS)
            create_table(spark, self.encounters, ENCOUNTER_PAIRS)
            create_table(spark, self.revenue, REVENUE_PARTS)
        if late:
            create_table(spark, self.late, LATE_PARTS)


def _append_new_pairs(spark, batch_rows: DataFrame, path: str, schema, batch_id: int) -> None:
    cols = schema.fieldNames()
    pairs = batch_rows.select(*cols).where(F.col(cols[-1]).isNotNull()).distinct()
    seen = earlier(spark, path, schema, batch_id).select(*cols)
    write_batch(pairs.join(seen, cols, "left_anti"), path, batch_id)


def key_ranges(rows: DataFrame):
    """A filter on the stored keys that can match the batch: per source, the
    batch's smallest and largest key. It is pushed to the Parquet scan, so
    files whose key statistics fall outside every range are skipped; new
    transactions mostly carry recent ids, so most stored files are never read.
    The bounds are one row per source."""
    bounds = rows.groupBy("_source_system").agg(
        F.min("transaction_id").alias("lo"), F.max("transaction_id").alias("hi")).collect()
    cond = F.lit(False)
    for b in bounds:
        if b.lo is None:
            continue
        cond = cond | ((F.col("_source_system") == F.lit(b._source_system))
                       & F.col("transaction_id").between(F.lit(b.lo), F.lit(b.hi)))
    return cond


def make_handler(tables: TransactionStreamTables, revenue: bool = False, late: bool = False,
                 max_lateness_days: int = 30):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = conform_transactions(first_loaded_version(batch, "transactionid"), keep=("landing_date",))
        # The batch has the keys of its first versions, without the work of choosing them.
        ranges = key_ranges(conform_transactions(batch))
        stored = earlier(spark, tables.appended, APPENDED, batch_id).where(ranges).select(*KEY)
        new_rows = rows.join(stored, KEY, "left_anti").sortWithinPartitions(*reversed(KEY))
        write_batch(new_rows, tables.appended, batch_id)
        # Derived states read the rows just committed, not the lineage.
        new = read_table(spark, tables.appended, APPENDED).where(F.col(BATCH) == batch_id)
        clean = new.where(~F.col("_is_quarantined"))
        if revenue:
            keyed = clean.withColumn("report_month", report_month("service_date"))
            _append_new_pairs(spark, keyed, tables.patients, PATIENT_PAIRS, batch_id)
            _append_new_pairs(spark, keyed, tables.encounters, ENCOUNTER_PAIRS, batch_id)
            parts = keyed.groupBy(*GROUP).agg(
                F.sum(F.col("paid_amount").cast(MONEY)).cast("decimal(28,6)").alias("revenue"),
                F.count("paid_amount").alias("paid_rows"),
            )
            write_batch(parts, tables.revenue, batch_id)
        if late:
            accepted = F.datediff("landing_date", "service_date") <= max_lateness_days
            parts = clean.groupBy("_source_system", "service_date").agg(
                F.count(F.when(accepted, 1)).alias("accepted_rows"),
                F.sum(F.when(accepted, F.col("amount").cast(MONEY))).cast("decimal(28,6)").alias("billed"),
                F.count(F.when(~accepted, 1)).alias("dropped_rows"),
            )
            write_batch(parts, tables.late, batch_id)

    return handle


def run_transaction_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    revenue: bool = False,
    late: bool = False,
    files_per_trigger: int | None = 1,
    name: str = "transactions_stream",
) -> TransactionStreamTables:
    """Consume every landed file in ``source`` (oldest first) and return the
    folders of the resulting tables. Re-running with the same checkpoint
    resumes after the last committed micro-batch."""
    tables = TransactionStreamTables(state_root)
    tables.create(spark, revenue, late)
    stream = file_stream(spark, source, schemas.RAW_TRANSACTIONS, files_per_trigger)
    query = start(stream, make_handler(tables, revenue, late), checkpoint, name)
    run_to_completion(query)
    return tables


def appended_transactions(spark: SparkSession, tables: TransactionStreamTables) -> DataFrame:
    return read_table(spark, tables.appended, APPENDED).select(*schemas.SILVER_TRANSACTIONS.fieldNames())


def department_revenue(spark: SparkSession, tables: TransactionStreamTables) -> DataFrame:
    """Current revenue, patients and encounters per department and month."""
    rev = read_table(spark, tables.revenue, REVENUE_PARTS).groupBy(*GROUP).agg(
        F.sum("revenue").alias("_rev"), F.sum("paid_rows").alias("_paid_rows")
    )
    pats = read_table(spark, tables.patients, PATIENT_PAIRS).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("patient_volume"))
    encs = read_table(spark, tables.encounters, ENCOUNTER_PAIRS).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("total_encounters"))
    out = rev.join(pats, GROUP, "left").join(encs, GROUP, "left")
    return out.select(
        "dept_id", "report_month", "_source_system",
        F.coalesce("patient_volume", F.lit(0)).cast("bigint").alias("patient_volume"),
        F.coalesce("total_encounters", F.lit(0)).cast("bigint").alias("total_encounters"),
        F.when(F.col("_paid_rows") > 0, F.col("_rev")).cast("double").alias("total_revenue"),
    )


def late_row_revenue(spark: SparkSession, tables: TransactionStreamTables) -> DataFrame:
    parts = read_table(spark, tables.late, LATE_PARTS)
    out = parts.groupBy("_source_system", "service_date").agg(
        F.sum("accepted_rows").alias("accepted_rows"),
        F.sum("billed").alias("_billed"),
        F.sum("dropped_rows").alias("dropped_rows"),
    )
    return out.select(
        "_source_system", "service_date", F.col("accepted_rows").cast("bigint"),
        F.when(F.col("accepted_rows") > 0, F.col("_billed")).cast("double").alias("billed"),
        F.col("dropped_rows").cast("bigint"),
    )
