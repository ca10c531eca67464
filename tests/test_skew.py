"""Hot keys: one key holding a third of all rows must not change results,
and must be reduced before it reaches a single task."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.functions.columns import row_hash
from carelake.operators.components import min_label_components
from carelake.operators.dedupe import first_per_key
from carelake.operators.loads import scd2_history
from carelake.plans.reports import build_patient_history_as_of
from carelake.plans.silver import silver_patients, silver_transactions
from helpers import plan_text

N = 30_000


def _rows(spark):
    base = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), F.col("id").cast("string")))
        .alias("k"),
        (F.col("id") % 97).alias("day"),
        F.col("id").alias("v"),
    )
    return base.repartition(16)


def test_hot_key_top_one(spark):
    df = _rows(spark)
    out = first_per_key(df, ["k"], [F.col("day").desc(), F.col("v").asc()])
    hot = out.where("k = 'HOT'").collect()
    assert out.count() == 1 + N - N // 3
    assert len(hot) == 1 and hot[0].day == 96 and hot[0].v == min(
        i for i in range(0, N, 3) if i % 97 == 96)
    assert "Partial" in plan_text(out, "simple")


def test_hot_key_history(spark):
    df = _rows(spark).withColumn("t", F.timestamp_seconds(F.col("day") * 86400))
    one = first_per_key(df, ["k", "t"], [F.col("v").asc()]).withColumn(
        "_row_hash", row_hash([(F.col("v") % 2).cast("string")]))
    hist = scd2_history(one, ["k"], "t")
    hot = hist.where("k = 'HOT'")
    assert hot.where("is_current").count() == 1
    assert hot.count() <= 97


def test_hot_link_key_components(spark):
    nodes = spark.range(N).select(F.col("id").cast("string").alias("node"),
                                  F.format_string("%06d", "id").alias("label"))
    hot = spark.range(0, N, 3).select(F.col("id").cast("string").alias("node"), F.lit("shared").alias("link_key"))
    chain = spark.range(1, N, 3).select(F.col("id").cast("string").alias("node"),
                                        F.concat(F.lit("c"), (F.col("id") - 1).cast("string")).alias("link_key"))
    anchors = spark.range(0, N, 3).select(F.col("id").cast("string").alias("node"),
                                          F.concat(F.lit("c"), F.col("id").cast("string")).alias("link_key"))
    labels = min_label_components(nodes, hot.unionByName(chain).unionByName(anchors))
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    assert counts["000000"] == 2 * N // 3
    assert len(counts) == 1 + N // 3


def test_hot_patient_running_balance_matches_one_window(spark):
    from pyspark.sql import Window

    from carelake import schemas
    from carelake.plans import reports

    base = spark.range(N).select(
        F.format_string("T%06d", "id").alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("P%d", F.col("id") % 500))
        .alias("patient_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 40).cast("int")).alias("service_date"),
        ((F.col("id") % 1000) / 10.0).alias("amount"),
        F.when(F.col("id") % 4 == 0, F.lit(None)).otherwise((F.col("id") % 100) / 10.0).alias("paid_amount"),
    )
    t = base
    for f in schemas.SILVER_TRANSACTIONS.fields:
        if f.name not in t.columns:
            value = F.lit(False) if f.name == "_is_quarantined" else (
                F.lit("hospital_a") if f.name == "_source_system" else F.lit(None))
            t = t.withColumn(f.name, value.cast(f.dataType))
    got = reports.build_patient_running_balance(t)
    w = Window.partitionBy("patient_id").orderBy("service_date", "transaction_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = base.select(
        "transaction_id", F.row_number().over(w).alias("seq"),
        F.sum(F.col("amount").cast("decimal(18,6)")).over(upto).cast("double").alias("cumulative_billed"),
        F.sum(F.coalesce("paid_amount", F.lit(0.0)).cast("decimal(18,6)")).over(upto).cast("double")
        .alias("cumulative_paid"),
    )
    cols = ["transaction_id", "seq", "cumulative_billed", "cumulative_paid"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == N


def test_versions_are_not_copied_for_the_as_of_join(spark, sf001):
    """An open version covers all years to come; listed by year it would fill a broadcast."""
    joined = build_patient_history_as_of(silver_transactions(spark, sf001), silver_patients(spark, sf001))
    assert "Generate" not in plan_text(joined, "simple")
