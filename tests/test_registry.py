"""Registry lookups, snapshots, validation and change labels.

Response bodies below are made up for the test; they follow the registry's
JSON shape but describe no real provider.
"""

from __future__ import annotations

import datetime as dt
import json
import sys

from pyspark import cloudpickle

from carelake.plans import registry as r
from carelake import schemas


def person(first, last, updated="2024-01-01", taxonomy="Cardiology"):
    return json.dumps({"result_count": 1, "results": [{
        "enumeration_type": "NPI-1",
        "basic": {"first_name": first, "last_name": last, "last_updated": updated},
        "taxonomies": [{"desc": taxonomy}] if taxonomy else []}]})


def organisation(name, first, last, title):
    return json.dumps({"result_count": 1, "results": [{
        "enumeration_type": "NPI-2",
        "basic": {"organization_name": name, "authorized_official_first_name": first,
                  "authorized_official_last_name": last, "authorized_official_title_or_position": title,
                  "last_updated": "2024-02-02"}}]})


def ts(day, hour=3):
    return dt.datetime(2024, 12, day, hour, 0, 0)


def responses(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_NPI_RESPONSES)


def test_flatten_separates_outcomes(spark):
    df = responses(spark, [
        (1, 10, ts(31), None, None),
        (2, 11, ts(31), 500, "oops"),
        (3, 12, ts(31), 200, "<html>"),
        (4, 13, ts(31), 200, '{"result_count": 1, "results": [{"enum'),
        (5, 14, ts(31), 200, ""),
        (6, 15, ts(31), 200, '{"result_count": 0, "results": []}'),
        (7, 16, ts(31), 200, person("Ana", "Lee")),
        (8, 17, ts(31), 200, organisation("Clinic", "Bo", "Tan", "CEO")),
        (9, 18, ts(31), 200, person("Cy", "Ray", taxonomy=None)),
    ])
    got = {row.response_id: row for row in r.build_registry_response_flatten(df).collect()}
    assert [got[i].outcome for i in range(1, 10)] == [
        "TIMEOUT", "HTTP_ERROR", "MALFORMED", "MALFORMED", "MALFORMED", "NOT_FOUND", "FOUND", "FOUND", "FOUND"]
    assert (got[7].first_name, got[7].position, got[7].organization_name, got[7].taxonomy_count) == (
        "Ana", "Cardiology", None, 1)
    assert (got[8].first_name, got[8].last_name, got[8].position, got[8].organization_name) == (
        "Bo", "Tan", "CEO", "Clinic")
    assert got[9].position is None and got[9].taxonomy_count == 0
    assert got[1].first_name is None and got[1].taxonomy_count is None


def test_snapshot_takes_latest_fetch_of_the_day(spark):
    df = responses(spark, [
        (1, 10, ts(31, 1), 200, person("Old", "Name")),
        (2, 10, ts(31, 5), 200, person("New", "Name")),
        (3, 11, ts(30), 200, person("Prev", "Day")),
        (4, 12, ts(31), None, None),
    ])
    snap = {row.npi_id: row for row in r.build_npi_snapshot(df, dt.date(2024, 12, 31)).collect()}
    assert set(snap) == {"10", "12"}
    assert snap["10"].npi_first_name == "New" and snap["10"].refreshed_at == "2024-12-31 05:00:00"
    assert snap["12"].npi_found is False and snap["12"].refreshed_at is None


def test_change_detection_skips_days_without_fetches(spark):
    df = responses(spark, [
        (1, 10, ts(27), 200, person("A", "B", updated="2024-01-01")),
        (2, 10, ts(31), 200, person("A", "B", updated="2024-06-01")),
        (3, 11, ts(27), 200, person("C", "D", updated="2024-01-01")),
        (4, 11, ts(31), 200, person("C", "D", updated=None)),
        (5, 12, ts(31), 200, person("E", "F")),
    ])
    cur = r.build_npi_snapshot(df, dt.date(2024, 12, 31))
    got = dict(r.build_npi_change_detection(cur, r.previous_snapshot(df, dt.date(2024, 12, 31)))
               .select("npi_id", "change_type").collect())
    assert got == {"10": "UPDATED", "11": "UNCHANGED", "12": "NEW"}
    first_day = r.build_npi_change_detection(
        r.build_npi_snapshot(df, dt.date(2024, 12, 27)), r.previous_snapshot(df, dt.date(2024, 12, 27)))
    assert {row.change_type for row in first_day.collect()} == {"NEW"}


def test_validation_statuses(spark):
    df = responses(spark, [
        (1, 1000000001, ts(31), 200, person("ANA", "Lee")),
        (2, 1000000002, ts(31), 200, person(None, "Kim")),
        (3, 1000000003, ts(31), 200, person(None, "Kim")),
        (4, 1000000004, ts(31), 200, person("Bo", "Tan")),
    ])
    providers = spark.createDataFrame([
        ("hospital_a", "H1-P1", "Ana", "Lee", "x", "D1", 1000000001, dt.date(2024, 12, 31)),
        ("hospital_a", "H1-P2", "Jo", "Kim", "x", "D1", 1000000002, dt.date(2024, 12, 31)),
        ("hospital_a", "H1-P3", "Jo", "Park", "x", "D1", 1000000003, dt.date(2024, 12, 31)),
        ("hospital_b", "H2-P4", " Bo", "Tan", "x", "D1", 1000000004, dt.date(2024, 12, 31)),
        ("hospital_b", "H2-P5", "Cy", "Ray", "x", "D1", None, dt.date(2024, 12, 31)),
    ], schemas.RAW_PROVIDERS)
    out = r.build_npi_validation(r.providers_as_of(providers), r.build_npi_snapshot(df))
    got = dict(out.select("providerid", "validation_status").collect())
    assert got == {"H1-P1": "VALID", "H1-P2": "NPI_NOT_FOUND", "H1-P3": "NAME_MISMATCH",
                   "H2-P4": "NAME_MISMATCH", "H2-P5": "NPI_NOT_FOUND"}


# Python workers cannot import this test module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _stub_fetch(npi):
    if npi == 3:
        raise TimeoutError("no answer")
    return 200, person(f"F{npi}", "L")


def test_enrich_looks_up_each_distinct_key_once(spark):
    keys = spark.createDataFrame([(1,), (1,), (2,), (3,), (0,), (None,)], "npi bigint")
    out = r.enrich_distinct_keys(r.lookup_keys(keys), _stub_fetch, partitions=2, threads=2)
    rows = {row.npi: row for row in out.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[3].http_status is None and "TimeoutError" in rows[3].error
    flat = r.build_registry_response_flatten(
        out.withColumn("response_id", out["npi"]).select(*schemas.RAW_NPI_RESPONSES.fieldNames()))
    assert dict(flat.select("npi", "outcome").collect()) == {1: "FOUND", 2: "FOUND", 3: "TIMEOUT"}


def test_shared_npi_and_conflicts(spark):
    p = spark.createDataFrame([
        ("HA-P1", "hospital_a", "1000000001", "Ana", "Lee", True),
        ("HB-P9", "hospital_b", "1000000001", " ana", "LEE ", True),
        ("HA-P2", "hospital_a", "1000000002", "Bo", "Tan", True),
        ("HB-P8", "hospital_b", "1000000002", "Bo", "Tang", True),
        ("HA-P3", "hospital_a", "0", "Cy", "Ray", True),
        ("HA-P4", "hospital_a", "123", "Di", "Ox", True),
    ], "provider_id string, _source_system string, npi string, first_name string, last_name string, is_current boolean")
    shared = {row.npi: row for row in r.build_npi_shared_across_hospitals(p).collect()}
    assert shared["1000000001"].names_agree is True and shared["1000000001"].provider_ids == ["HA-P1", "HB-P9"]
    assert shared["1000000002"].names_agree is False and "0" not in shared
    problems = {(row.provider_id, row.problem) for row in r.build_provider_npi_conflicts(p).collect()}
    assert problems == {("HA-P2", "NAME_CONFLICT"), ("HB-P8", "NAME_CONFLICT"), ("HA-P3", "MISSING"),
                        ("HA-P4", "MALFORMED")}


def test_daily_job_writes_three_dated_datasets_and_reuses_stored_snapshots(spark):
    import tempfile

    df = responses(spark, [
        (1, 10, ts(30), 200, person("A", "B", updated="2024-01-01")),
        (2, 10, ts(31), 200, person("A", "B", updated="2024-06-01")),
        (3, 11, ts(31), 200, person("C", "D")),
    ])
    providers = spark.createDataFrame([
        ("hospital_a", "H1-P1", "A", "B", "x", "D1", 10, dt.date(2024, 12, 30)),
        ("hospital_a", "H1-P2", "C", "D", "x", "D1", 11, dt.date(2024, 12, 30)),
    ], schemas.RAW_PROVIDERS)
    out = tempfile.mkdtemp(prefix="registry-")
    first = r.build_npi_validation_run(spark, providers, df, out, dt.date(2024, 12, 30))
    again = r.build_npi_validation_run(spark, providers, df, out, dt.date(2024, 12, 31))
    assert {(x.dataset, x.row_count) for x in first.collect()} == {
        ("npi_snapshot", 1), ("npi_validation", 2), ("npi_change_detection", 1)}
    assert {(x.dataset, x.row_count) for x in again.collect()} == {
        ("npi_snapshot", 2), ("npi_validation", 2), ("npi_change_detection", 2)}
    changes = spark.read.parquet(f"{out}/npi_change_detection").where("dt = DATE'2024-12-31'")
    assert dict(changes.select("npi_id", "change_type").collect()) == {"10": "UPDATED", "11": "NEW"}
    r.build_npi_validation_run(spark, providers, df, out, dt.date(2024, 12, 31))
    days = sorted({x.dt for x in spark.read.parquet(f"{out}/npi_snapshot").collect()})
    assert days == [dt.date(2024, 12, 30), dt.date(2024, 12, 31)]
