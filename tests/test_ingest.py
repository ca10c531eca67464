"""Ingest: watermarks, look-back, failures, landing round trip and audit."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from carelake import schemas
from carelake.plans import ingest
from carelake.sinks import files
from carelake.sinks.landing import LandedTable

UTC = dt.timezone.utc


class _Reader:
    """Two small made-up source tables; 'empty' has no rows."""

    def __init__(self, spark):
        self.spark = spark

    def read(self, datasource, tablename):
        if tablename == "departments":
            return self.spark.createDataFrame(
                [(datasource, "D1", "Cardiology", dt.date(2024, 3, 5)), (datasource, "D0", "Old", dt.date(2024, 3, 4))],
                schemas.RAW_DEPARTMENTS)
        if tablename == "transactions":
            return self.spark.createDataFrame([], schemas.RAW_TRANSACTIONS)
        return None


def test_failures_are_isolated_and_audited_rows_only_for_successes(spark):
    config = spark.createDataFrame([
        ("db", "hospital_a", "departments", "Full", None, "1", "x"),
        ("db", "hospital_a", "transactions", " incremental ", "ModifiedDate", "1", "x"),
        ("db", "hospital_a", "payors", "Delta", "ModifiedDate", "1", "x"),
        ("db", "hospital_a", "claims", "Full", None, "0", "x"),
    ], schemas.INGEST_CONFIG)
    audit = spark.createDataFrame([], schemas.AUDIT_LOG)
    out = tempfile.mkdtemp(prefix="ingest-")
    landing, audit_path, log_path = ingest.landing_root_of(out)
    run = dt.datetime(2024, 3, 6, tzinfo=UTC)
    result = ingest.ingest(spark, config, audit, _Reader(spark), landing, audit_path, log_path, run_time=run)
    status = {r.tablename: (r.status, r.record_count) for r in result.status.collect()}
    assert status == {"departments": ("SUCCESS", 1), "transactions": ("SUCCESS", 0), "payors": ("FAILED", None)}
    audited = {r.tablename: r.record_count for r in spark.read.parquet(audit_path).collect()}
    assert audited == {"departments": 1, "transactions": 0}
    tx_files = [f for _, _, fs in os.walk(f"{landing}/hospital_a/transactions") for f in fs if f.startswith("part-")]
    assert tx_files == []
    back = ingest.read_landing(spark, f"{landing}/hospital_a/departments", schemas.RAW_DEPARTMENTS).collect()
    assert [(r.deptid, r.landing_date) for r in back] == [("D1", dt.date(2024, 3, 5))]
    events = {r.event_type for r in spark.read.parquet(log_path).collect()}
    assert events == {"INFO", "SUCCESS", "ERROR"}


def test_deferred_audit_waits_for_the_caller(spark):
    config = spark.createDataFrame([("db", "hospital_a", "departments", "Full", None, "1", "x")], schemas.INGEST_CONFIG)
    out = tempfile.mkdtemp(prefix="ingest-")
    landing, audit_path, log_path = ingest.landing_root_of(out)
    result = ingest.ingest(spark, config, spark.createDataFrame([], schemas.AUDIT_LOG), _Reader(spark),
                           landing, audit_path, log_path, defer_audit=True)
    assert not os.path.exists(audit_path) and len(result.audit_rows) == 1


def test_missing_landing_batch_reads_as_empty_typed_table(spark):
    df = ingest.read_landing(spark, tempfile.mkdtemp(prefix="none-") + "/absent", schemas.RAW_TRANSACTIONS)
    assert df.count() == 0 and df.schema == schemas.RAW_TRANSACTIONS


def test_landed_files_are_compressed_and_read_back(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(files, "ROWS_PER_LANDED_FILE", 400)
    rows = spark.range(1000).selectExpr("'D1' AS deptid", "'made up' AS name", "'a' AS datasource", "current_date() AS landing_date")
    landed = LandedTable(spark, str(tmp_path / "departments"))
    assert landed.land(rows.coalesce(1), dt.date(2024, 3, 5), "r1") == 1000
    written = [f for _, _, names in os.walk(landed.root) for f in names if f.startswith("part-")]
    assert len(written) == 3 and all(f.endswith(".json.gz") for f in written)
    assert landed.read(rows.schema).exceptAll(rows).count() == 0
    assert landed.read(rows.schema).count() == 1000
