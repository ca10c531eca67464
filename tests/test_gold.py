"""Gold marts on small hand-built silver tables."""

from __future__ import annotations

import datetime as dt

from carelake import schemas
from carelake.plans import gold

D = dt.date(2024, 3, 5)


def tx(spark, rows):
    """rows: (transaction_id, provider_id, dept_id, claim_id, amount, paid_amount, quarantined)."""
    full = []
    for tid, prov, dept, claim, amount, paid, q in rows:
        full.append((tid, tid, dept, prov, claim, "HA-1", "HA-E1", "NA", "NA", "PYR1", "A00", "100", "Visit",
                     "Commercial", "Insurance", amount, paid, D, D, None, None, None, "hospital_a", q))
    return spark.createDataFrame(full, schemas.SILVER_TRANSACTIONS)


def claims(spark, rows):
    full = [(cid, cid, None, None, None, None, None, D, D, "PYR1", 1.0, 1.0, status, "Self", 0.0, 0.0, 0.0,
             None, None, "hospital_a", False) for cid, status in rows]
    return spark.createDataFrame(full, schemas.SILVER_CLAIMS)


def test_financial_metrics_example(spark):
    t = tx(spark, [("T1", "P", "D", "HA-C1", 100.0, 80.0, False), ("T2", "P", "D", "HA-C1", 50.0, None, False),
                   ("T3", "P", "D", "HA-C2", 30.0, 30.0, False), ("T4", "P", "D", "HA-C2", 999.0, 1.0, True)])
    cl = claims(spark, [("HA-C1", "Approved"), ("HA-C2", "Denied")])
    row = gold.build_financial_metrics(t, cl).first()
    assert (row.total_billed, row.total_revenue, row.outstanding_balance) == (180.0, 110.0, 70.0)
    assert (row.total_claims, row.successful_claims, row.claim_success_rate) == (2, 1, 50.0)


def test_fact_without_dimension_keeps_amount(spark):
    t = tx(spark, [("T1", "HA-PROV1", "HA-D1", "C", 10.0, 1.0, False),
                   ("T2", "HA-H1-PROV1", "HA-D1", "C", 5.0, 1.0, False)])
    p = spark.createDataFrame([
        ("sk1", "HA-PROV1", "H1-PROV1", "HA-D1", "1", "Ana", "Lee", "Cardio", "hospital_a", "h", False, True,
         None, None),
    ], schemas.SILVER_PROVIDERS)
    d = spark.createDataFrame([("HA-D1", "D1", "Cardiology", "hospital_a", False)], schemas.SILVER_DEPARTMENTS)
    got = {r.provider_id: r for r in gold.build_provider_department_charge(t, p, d).collect()}
    assert got["HA-PROV1"].provider_full_name == "Ana Lee" and got["HA-PROV1"].total_charge_amount == 10.0
    assert got["HA-H1-PROV1"].provider_first_name is None and got["HA-H1-PROV1"].total_charge_amount == 5.0


def test_quarantined_current_version_gives_null_attributes(spark):
    t = tx(spark, [("T1", "HA-PROV1", "HA-D1", "C", 10.0, 1.0, False)])
    p = spark.createDataFrame([
        ("sk1", "HA-PROV1", "H1-PROV1", "HA-D1", "1", "Ana", "Lee", "Cardio", "hospital_a", "h", False, False,
         None, None),
        ("sk2", "HA-PROV1", "H1-PROV1", "HA-D1", "1", "Ana", "Lee", None, "hospital_a", "h2", True, True,
         None, None),
    ], schemas.SILVER_PROVIDERS)
    d = spark.createDataFrame([], schemas.SILVER_DEPARTMENTS)
    row = gold.build_provider_department_charge(t, p, d).first()
    assert row.provider_first_name is None and row.total_charge_amount == 10.0


def test_marts_reconcile_on_real_tables(spark, sf001):
    rows = gold.gold_totals_reconciliation(spark, sf001).collect()
    assert rows and all(r.agrees for r in rows)
