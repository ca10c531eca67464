"""Jobs without reference SQL, checked against plain-Python versions on the
real small tables (whole tables, no sampling)."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from carelake.functions.columns import EMPTY_SHA256
from carelake.plans import approximate, matching, quality, reports, silver
from carelake.plans.bronze import build_bronze_claims
from carelake.sources.tables import read_raw


@pytest.fixture(scope="module")
def root(sf01):
    return sf01


def test_patient_history_as_of(spark, root):
    t = silver.silver_transactions(spark, root).where("NOT _is_quarantined").collect()
    p = silver.silver_patients(spark, root).where("NOT _is_quarantined").collect()
    versions = defaultdict(list)
    for v in p:
        versions[(v.patient_id, v._source_system)].append(v)
    want = {}
    import datetime as dt
    for r in t:
        at = dt.datetime(r.service_date.year, r.service_date.month, r.service_date.day)
        hit = [v for v in versions[(r.patient_id, r._source_system)]
               if v.effective_from <= at and (v.effective_to is None or v.effective_to > at)]
        assert len(hit) <= 1
        want[(r.transaction_id, r._source_system)] = (hit[0].effective_from, hit[0].address) if hit else (None, None)
    got = {(r.transaction_id, r._source_system): (r.version_effective_from, r.address)
           for r in reports.patient_history_as_of(spark, root).collect()}
    assert got == want


def test_cross_hospital_match_equals_union_find(spark, root):
    cur = silver.silver_patients(spark, root).where("is_current").collect()
    parent = {r.patient_id: r.patient_id for r in cur}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in cur:
        if r.ssn_hash and r.ssn_hash != EMPTY_SHA256:
            groups[("s", r.ssn_hash)].append(r.patient_id)
        if r.date_of_birth and r.first_name is not None and r.last_name is not None:
            groups[("d", r.date_of_birth, r.first_name.strip().upper(), r.last_name.strip().upper())].append(r.patient_id)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for r in cur:
        comps[find(r.patient_id)].append(r)
    want = {}
    for members in comps.values():
        person = min(m.patient_id for m in members)
        for m in members:
            want[m.patient_id] = (person, len(members), len({x._source_system for x in members}))
    got = {r.patient_id: (r.person_id, r.component_size, r.hospitals)
           for r in matching.cross_hospital_patient_match(spark, root).collect()}
    assert got == want


def test_claim_status_timeline(spark, root):
    rows = build_bronze_claims(read_raw(spark, root, "claim_files")).where("claimid IS NOT NULL").collect()
    by = defaultdict(list)
    for r in rows:
        by[(r._source_system, r.claimid)].append((r.modifieddate, None if r.claimstatus is None else r.claimstatus.strip()))
    want = {}
    for k, items in by.items():
        items.sort(key=lambda x: (x[0], x[1] is None, x[1] or ""))
        seq = []
        for _, s in items:
            if s is not None and (not seq or seq[-1] != s):
                seq.append(s)
        want[k] = (seq, len(items), items[-1][1])
    got = {(r._source_system, r.claimid): (r.statuses, r.revisions, r.final_status)
           for r in reports.claim_status_timeline(spark, root).collect()}
    assert got == want


def test_department_name_changes(spark, root):
    rows = read_raw(spark, root, "hosp_departments").collect()
    names = defaultdict(lambda: defaultdict(set))
    for r in rows:
        names[(r.datasource, r.landing_date)][r.deptid].add(r.name)
    want = set()
    for ds in {r.datasource for r in rows}:
        days = sorted(d for (s, d) in names if s == ds)
        for prev, cur in zip(days, days[1:]):
            a, b = names[(ds, prev)], names[(ds, cur)]
            for dept in set(a) | set(b):
                if dept not in a:
                    want.add((ds, dept, cur, "ADDED"))
                elif dept not in b:
                    want.add((ds, dept, cur, "REMOVED"))
                elif a[dept] != b[dept]:
                    want.add((ds, dept, cur, "RENAMED"))
    got = {(r.datasource, r.deptid, r.landing_date, r.change)
           for r in quality.build_department_name_changes(read_raw(spark, root, "hosp_departments")).collect()}
    assert got == want and want


def test_key_conflicts(spark, root):
    raw = read_raw(spark, root, "hosp_transactions")
    cols = [c for c in raw.columns if c != "landing_date"]
    distinct = {tuple(r[c] for c in cols) for r in raw.collect()}
    by = defaultdict(list)
    for row in distinct:
        by[(row[0], row[1])].append(row)
    want = {}
    for k, rs in by.items():
        if len(rs) >= 2:
            changed = sorted(c for i, c in enumerate(cols)
                             if c not in ("datasource", "transactionid", "modifieddate") and len({r[i] for r in rs}) > 1)
            want[k] = (len(rs), changed)
    got = {(r.source, r.key_value): (r.versions, r.changed_columns)
           for r in quality.key_conflict_report(spark, root).where("table_name = 'hosp_transactions'").collect()}
    assert got == want


def test_history_checks(spark, root):
    assert quality.scd2_history_check(spark, root).count() == 0
    bad = spark.createDataFrame([
        ("P1", "hospital_a", True, "2024-01-01", "2024-01-02"), ("P1", "hospital_a", True, "2024-01-03", None),
        ("P2", "hospital_a", False, "2024-01-01", None), ("P2", "hospital_a", False, "2024-01-05", "2024-01-06"),
    ], "provider_id string, _source_system string, is_current boolean, effective_from string, effective_to string")
    bad = bad.selectExpr("provider_id", "_source_system", "is_current", "cast(effective_from as timestamp) effective_from",
                         "cast(effective_to as timestamp) effective_to")
    empty_patients = bad.limit(0).withColumnRenamed("provider_id", "patient_id")
    got = {(r.entity_id, r.problem) for r in quality.build_scd2_history_check(bad, empty_patients).collect()}
    assert got == {("P1", "MANY_CURRENT"), ("P1", "GAP_OR_OVERLAP"), ("P2", "NO_CURRENT"),
                   ("P2", "GAP_OR_OVERLAP"), ("P2", "OPEN_NOT_LAST")}


def _text(v):
    return "" if v is None else str(v)


def test_patient_version_history(spark, root):
    p = silver.silver_patients(spark, root).collect()
    by = defaultdict(list)
    for v in p:
        by[(v.patient_id, v._source_system)].append(v)
    attrs = ["ssn_hash", "date_of_birth", "first_name", "last_name", "middle_name", "phone_number", "address", "gender"]
    want = {}
    for k, vs in by.items():
        vs.sort(key=lambda v: v.effective_from)
        for i in range(1, len(vs)):
            want[(k[0], k[1], i + 1)] = [a for a in attrs if _text(vs[i][a]) != _text(vs[i - 1][a])]
    got = {(r.patient_id, r._source_system, r.version_no): r.changed_columns
           for r in quality.patient_version_history(spark, root).collect()}
    assert got == want and all(want.values())


def test_month_over_month_and_outliers(spark, root):
    t = silver.silver_transactions(spark, root).where("NOT _is_quarantined").collect()
    billed = defaultdict(float)
    for r in t:
        billed[(r.provider_id, r._source_system, r.service_date.strftime("%Y-%m"))] += r.amount
    got = {(r.provider_id, r._source_system, r.report_month): r for r in reports.provider_month_over_month(spark, root).collect()}
    for (p, s, m), b in billed.items():
        y, mo = int(m[:4]), int(m[5:])
        prev = f"{y - (mo == 1)}-{12 if mo == 1 else mo - 1:02d}"
        row = got[(p, s, m)]
        assert math.isclose(row.billed, b, abs_tol=1e-6)
        pb = billed.get((p, s, prev))
        assert (row.prev_month_billed is None) == (pb is None)
    stats = defaultdict(list)
    for r in t:
        stats[r.procedure_code].append(r.amount)
    want = set()
    for r in t:
        xs = stats[r.procedure_code]
        if len(xs) < 30:
            continue
        mean = sum(xs) / len(xs)
        sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / len(xs))
        if sd > 0 and abs(r.amount - mean) > 3 * sd:
            want.add(r.transaction_id)
    assert {r.transaction_id for r in reports.procedure_charge_outliers(spark, root).collect()} == want


def test_approximations_within_bounds(spark, root):
    t = silver.silver_transactions(spark, root).where("NOT _is_quarantined").collect()
    exact = defaultdict(set)
    for r in t:
        if r.patient_id is not None:
            exact[(r.dept_id, r._source_system, r.service_date.strftime("%Y-%m"))].add(r.patient_id)
    for r in approximate.approx_distinct_patients_by_department(spark, root).collect():
        n = len(exact[(r.dept_id, r._source_system, r.report_month)])
        assert abs(r.approx_patients - n) <= (2 if n <= 100 else 0.05 * n)
    counts = defaultdict(lambda: defaultdict(int))
    for r in t:
        counts[(r._source_system, r.service_date.strftime("%Y-%m"))][r.procedure_code] += 1
    got = defaultdict(dict)
    for r in approximate.approx_top_procedures(spark, root).collect():
        got[(r._source_system, r.report_month)][r.procedure_code] = r.approx_count
    for g, codes in counts.items():
        n = sum(codes.values())
        for code, c in codes.items():
            if c >= 0.02 * n:
                assert code in got[g]
            if c < 0.015 * n:
                assert code not in got[g]
        for code, c in got[g].items():
            assert abs(c - codes[code]) <= 0.005 * n
    claims = silver.silver_claims(spark, root).where("NOT _is_quarantined AND claim_amount IS NOT NULL").collect()
    amounts = defaultdict(list)
    for c in claims:
        amounts[(c.payor_id, c._source_system)].append(c.claim_amount)
    for r in approximate.approx_claim_amount_quantiles(spark, root).collect():
        xs = sorted(amounts[(r.payor_id, r._source_system)])
        n = len(xs)
        assert r.claims == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_unbilled_encounters(spark, root):
    import datetime as dt
    e = silver.silver_encounters(spark, root).where("NOT _is_quarantined").collect()
    billed = {(r.encounter_id, r._source_system)
              for r in silver.silver_transactions(spark, root).where("NOT _is_quarantined").collect()}
    want = {(r.encounter_id, r._source_system) for r in e
            if r.encounter_date <= dt.date(2024, 12, 31) and (r.encounter_id, r._source_system) not in billed}
    got = {(r.encounter_id, r._source_system) for r in reports.unbilled_encounters(spark, root).collect()}
    assert got == want


def test_registry_record_drift(spark, root):
    from carelake.plans import registry
    snaps = registry.build_daily_snapshots(read_raw(spark, root, "npi_responses")).collect()
    by = defaultdict(list)
    for s in snaps:
        by[s.npi_id].append(s)
    want = {}
    for npi, rows in by.items():
        rows.sort(key=lambda r: r.dt)
        want[(npi, rows[0].dt)] = "FIRST_SEEN"
        for a, b in zip(rows, rows[1:]):
            if a.npi_found != b.npi_found:
                want[(npi, b.dt)] = "FOUND_CHANGED"
            elif (a.npi_first_name, a.npi_last_name) != (b.npi_first_name, b.npi_last_name):
                want[(npi, b.dt)] = "NAME_CHANGED"
            elif a.npi_last_updated != b.npi_last_updated:
                want[(npi, b.dt)] = "UPDATED"
    got = {(r.npi_id, r.dt): r.change for r in registry.registry_record_drift(spark, root).collect()}
    assert got == want
