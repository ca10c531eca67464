"""Stored registry answers against a plain version; lookups are asked for once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake import schemas
from carelake.functions.registry import USABLE_OUTCOMES
from carelake.plans import registry
from carelake.plans.registry_cache import MONTHLY_RUNS, refresh_answers, registry_lookup_cache
from carelake.sources.tables import read_raw


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_lookups_of_a_year_equal_the_plain_version(spark, data_dir, root):
    root = os.path.join(data_dir, root)
    responses = registry.build_registry_response_flatten(read_raw(spark, root, "npi_monthly_responses"))
    answers = {}
    for r in sorted(responses.withColumn("day", F.to_date("fetched_at")).collect(), key=lambda r: (r.fetched_at, r.response_id)):
        answers[r.npi, r.day] = (r.response_id, r.outcome)
    providers = read_raw(spark, root, "hosp_providers").collect()
    latest = {s: max(r.landing_date for r in providers if r.datasource == s) for s in {r.datasource for r in providers}}
    keys = {r.npi for r in providers if r.npi and r.landing_date == latest[r.datasource]}
    expected, history = [], {npi: [] for npi in keys}
    for day in MONTHLY_RUNS:
        for npi, asked in history.items():
            usable = [d for d, outcome in asked if outcome in USABLE_OUTCOMES]
            if usable and (day - usable[-1]).days <= 60:
                continue
            reason = "FIRST" if not asked else "STALE" if asked[-1][1] in USABLE_OUTCOMES else "RETRY"
            response, outcome = answers.get((npi, day), (None, "TIMEOUT"))
            expected.append((npi, day, response, outcome, reason))
            asked.append((day, outcome))
    assert Counter(map(tuple, registry_lookup_cache(spark, root).collect())) == Counter(expected)


def test_the_live_registry_is_asked_once_per_due_npi(spark):
    calls, store = tempfile.mkdtemp(prefix="calls-"), tempfile.mkdtemp(prefix="answers-") + "/answers"

    def fetch(npi):  # a made-up registry that notes each call
        with open(f"{calls}/{npi}", "a") as notes:
            notes.write("x")
        if npi == 3:
            raise TimeoutError
        return 200, '{"result_count": 0, "results": []}'

    providers = spark.createDataFrame([(1,), (1,), (2,), (3,), (0,), (None,)], "npi bigint").repartition(4)
    keys = registry.lookup_keys(providers)
    asked = lambda: {int(name): os.path.getsize(f"{calls}/{name}") for name in os.listdir(calls)}
    assert refresh_answers(keys, store, registry.live_lookup(fetch), dt.date(2024, 1, 1)) == 3 and asked() == {1: 1, 2: 1, 3: 1}
    assert refresh_answers(keys, store, registry.live_lookup(fetch), dt.date(2024, 2, 1)) == 1 and asked() == {1: 1, 2: 1, 3: 2}


def test_the_daily_job_asks_the_live_registry(spark):
    calls, out = tempfile.mkdtemp(prefix="calls-"), tempfile.mkdtemp(prefix="registry-")

    def fetch(npi):  # a made-up registry that notes each call
        with open(f"{calls}/{npi}", "a") as notes:
            notes.write("x")
        return 200, '{"result_count": 0, "results": []}'

    rows = [("hospital_a", f"H1-P{i}", "A", "B", "x", "D1", npi, dt.date(2024, 12, day)) for i, (npi, day) in enumerate(
        [(10, 30), (10, 31), (11, 31), (0, 31), (None, 31)])]
    providers = spark.createDataFrame(rows, schemas.RAW_PROVIDERS)
    saved = spark.createDataFrame([], schemas.RAW_NPI_RESPONSES)
    written = registry.build_npi_validation_run(spark, providers, saved, out, dt.date(2024, 12, 31), registry.live_lookup(fetch))
    assert dict(written.select("dataset", "row_count").collect()) == {"npi_snapshot": 2, "npi_validation": 4, "npi_change_detection": 2}
    assert {name: os.path.getsize(f"{calls}/{name}") for name in os.listdir(calls)} == {"10": 1, "11": 1}
