"""Column expressions: keys, hashes, dates, money and codes."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from carelake.functions.columns import (
    EMPTY_SHA256, epoch_ms_to_date, exact_sum, mask_ssn, normalise_code, row_hash, safe_divide,
)
from carelake.functions.sources import namespaced, patient_key, patient_key_by_marker, source_from_path


def test_epoch_ms_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark.range(1).select(epoch_ms_to_date(F.lit(-86400000)).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(got) == "1969-12-31"


def test_null_ssn_hashes_as_empty_string(spark):
    # "900-12-3456" is a made-up number in a range never issued as an SSN.
    df = spark.createDataFrame([(None,), ("900-12-3456",)], "ssn string")
    got = [r.h for r in df.select(mask_ssn("ssn").alias("h")).collect()]
    assert got[0] == EMPTY_SHA256
    assert got[1] == hashlib.sha256(b"900-12-3456").hexdigest()


def test_row_hash_reads_null_as_empty_and_keeps_positions(spark):
    df = spark.createDataFrame([("a", None, "c"), ("a", "", "c"), (None, "a", "c")], "x string, y string, z string")
    got = [r.h for r in df.select(row_hash(["x", "y", "z"]).alias("h")).collect()]
    assert got[0] == got[1] == hashlib.sha256(b"a||c").hexdigest()
    assert got[2] == hashlib.sha256(b"|a|c").hexdigest()


def test_code_normalisation(spark):
    df = spark.createDataFrame([("00100",), (" 0001U ",), ("000",), ("0123T",), (None,)], "c string")
    got = [r.n for r in df.select(normalise_code("c").alias("n")).collect()]
    assert got == ["100", "0001U", "0", "0123T", None]


def test_money_sums_are_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "a double")
    assert df.agg(exact_sum("a").alias("s")).first().s == 0.3
    empty = spark.createDataFrame([(None,)], "a double")
    assert empty.agg(exact_sum("a").alias("s")).first().s is None


def test_safe_divide_gives_null_on_zero(spark):
    row = spark.range(1).select(safe_divide(F.lit(1.0), F.lit(0)).alias("q")).first()
    assert row.q is None


def test_keys_and_markers(spark):
    df = spark.createDataFrame(
        [("hospital_a", "PROV1", "HOSP1000007"), ("hospital_b", None, "HOSP1-7"), ("hospital_b", "X", "HOSP2001")],
        "ds string, k string, p string")
    rows = df.select(
        namespaced("ds", "k").alias("n"), patient_key("ds", "p").alias("pk"), patient_key_by_marker("p").alias("pc")
    ).collect()
    assert [r.n for r in rows] == ["HA-PROV1", None, "HB-X"]
    assert [r.pk for r in rows] == ["HA-000007", "HOSP1-7", "HB-001"]
    assert rows[1].pc == "HA--7"


def test_claim_file_tagging(spark):
    df = spark.createDataFrame([("landing/hospital1/a.csv",), ("other.csv",), ("HOSPITAL1.csv",)], "f string")
    assert [r.s for r in df.select(source_from_path("f").alias("s")).collect()] == [
        "hospital_a", "hospital_b", "hospital_b"]
