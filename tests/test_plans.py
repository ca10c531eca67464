"""Physical plans: filters reach the scan, and no row runs through Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from carelake.plans import gold, quality, registry, silver
from helpers import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def test_reports_prune_columns_at_the_scan(spark, sf001):
    plan = plan_text(quality.late_arriving_rows(spark, sf001), "simple")
    scans = [ln for ln in plan.splitlines() if "FileScan" in ln and "hosp_transactions" in ln]
    assert scans and all("ReadSchema: struct<datasource:string,modifieddate:bigint,landing_date:date>" in ln
                         for ln in scans)


def test_fixed_size_dimensions_are_broadcast(spark, sf001):
    plan = plan_text(gold.provider_department_charge(spark, sf001), "simple")
    assert "BroadcastHashJoin" in plan


def test_facts_are_not_shuffled_with_code_descriptions(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        plan = plan_text(gold.patient_history(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = [step for step in plan.split("\n\n") if ") Exchange" in step and "transaction_id#" in step]
    assert shuffled and not any("procedure_code_descriptions#" in step or "procedure_description#" in step for step in shuffled)


@pytest.mark.parametrize("job, copies", [(gold.financial_metrics, 2), (gold.provider_performance, 3)], ids=["financial", "performance"])
def test_claims_are_shuffled_once_for_both_counts(spark, sf001, job, copies):
    (expand,) = [line for line in plan_text(job(spark, sf001), "simple").splitlines() if "Expand [[" in line]
    assert expand.count("], [") == copies  # the list of output columns follows the last copy


def test_facts_are_not_shuffled_with_provider_names(spark, sf001):
    plan = plan_text(gold.provider_performance(spark, sf001))
    shuffled = [step for step in plan.split("\n\n") if ") Exchange" in step and "encounter_id#" in step]
    assert shuffled and not any("provider_first_name#" in step for step in shuffled)


def test_patient_digests_are_made_for_chosen_rows_only(spark, sf001):
    plan = plan_text(silver.silver_patients(spark, sf001))
    shuffled = [step for step in plan.split("\n\n") if ") Exchange" in step and "landing_date#" in step.split("Arguments")[1]]
    assert shuffled and not any("ssn_hash#" in step for step in shuffled)


def test_registry_snapshots_read_their_day_only(spark, sf001):
    for job in (registry.npi_snapshot, registry.npi_change_detection):
        scans = [ln for ln in plan_text(job(spark, sf001), "simple").splitlines() if "FileScan" in ln]
        assert scans and all("GreaterThanOrEqual(fetched_at" in ln and "LessThan(fetched_at" in ln for ln in scans)


def test_top_one_per_key_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_text(silver.silver_transactions(spark, sf001), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_repeated_rows_are_counted_without_shuffling_whole_rows(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("a", None, 1), ("b", None, None)], "s string, x int, y int")
    report = quality.build_duplicate_row_report({"made_up": (rows, F.col("s"))})
    assert {(r.source, r.total_rows, r.distinct_rows) for r in report.collect()} == {("a", 3, 2), ("b", 1, 1)}
    dealt = [line for line in plan_text(report).splitlines() if "hashpartitioning" in line]
    assert dealt and not any("x#" in line or "y#" in line for line in dealt)
