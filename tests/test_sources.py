"""File sources: claim and code CSVs, dated snapshot datasets."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from carelake.plans import bronze, registry, silver
from carelake.sinks.files import write_dated

CLAIM_HEADER = ("claimid,transactionid,patientid,encounterid,providerid,deptid,servicedate,claimdate,payorid,"
                "claimamount,paidamount,claimstatus,payortype,deductible,coinsurance,copay,insertdate,modifieddate")
# Made-up claim lines for the test.
CLAIM_LINE = "C1,T1,HOSP1000001,E1,P1,D1,2024-01-02,2024-01-03,PY1,10.5,5.0,Approved ,Self,0,0,1,2024-01-03,2024-01-04"


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_claim_csvs_are_tagged_by_path(spark):
    root = tempfile.mkdtemp(prefix="claims-")
    _write(f"{root}/hospital1/claims_2024_01.csv", [CLAIM_HEADER, CLAIM_LINE, CLAIM_LINE])
    _write(f"{root}/other/claims.csv", [CLAIM_HEADER, CLAIM_LINE])
    rows = bronze.build_bronze_claims(bronze.claim_rows_from_csv(spark, f"{root}/*/*.csv")).collect()
    assert sorted(r._source_system for r in rows) == ["hospital_a", "hospital_b"]
    assert rows[0].claimstatus == "Approved " and rows[0].servicedate == "2024-01-02"


def test_code_csvs_keep_leading_zeros_until_silver(spark):
    root = tempfile.mkdtemp(prefix="codes-")
    _write(f"{root}/cpt.csv", ["procedure_code_category,cpt_codes,procedure_code_descriptions,code_status",
                               "Anesthesia,00100,Made-up description,Active", "Lab,0001U,Made-up test,Active"])
    bronze_rows = bronze.build_bronze_cpt_codes(bronze.cpt_rows_from_csv(spark, f"{root}/*.csv"))
    assert sorted(r.cpt_codes for r in bronze_rows.collect()) == ["0001U", "00100"]
    assert sorted(r.cpt_codes for r in silver.build_silver_cpt_codes(bronze_rows).collect()) == ["0001U", "100"]


def test_previous_snapshot_is_read_from_the_dated_dataset(spark):
    out = tempfile.mkdtemp(prefix="snap-") + "/npi_snapshot"
    assert registry.read_previous_snapshot(spark, out, dt.date(2024, 12, 31)) is None
    rows = [("1", True, "A", "B", None, None, "2024-01-01", "NPI-1", "2024-12-27 03:00:00", dt.date(2024, 12, 27)),
            ("1", True, "A", "B", None, None, "2024-02-01", "NPI-1", "2024-12-28 03:00:00", dt.date(2024, 12, 28))]
    schema = ("npi_id string, npi_found boolean, npi_first_name string, npi_last_name string, "
              "npi_organization_name string, npi_position string, npi_last_updated string, "
              "enumeration_type string, refreshed_at string, dt date")
    write_dated(spark.createDataFrame(rows, schema), out)
    prev = registry.read_previous_snapshot(spark, out, dt.date(2024, 12, 31)).collect()
    assert [r.npi_last_updated for r in prev] == ["2024-02-01"]
    write_dated(spark.createDataFrame(rows[:1], schema), out)
    assert {r.dt for r in spark.read.parquet(out).collect()} == {dt.date(2024, 12, 27), dt.date(2024, 12, 28)}
