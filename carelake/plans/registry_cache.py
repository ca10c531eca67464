"""Keeping registry answers for all provider NPIs, with as few lookups as possible.

Every answer of the registry is stored, failed lookups included. A run asks only for
NPIs without a fresh usable answer, each of them once, however many providers hold it.
How the registry is asked is a function, so the live service and saved
responses go through the same code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.registry import USABLE_OUTCOMES, outcome
from carelake.plans import silver
from carelake.plans.registry import Lookup, lookup_keys, saved_lookup
from carelake.session import ensure_utc, run_dir, shared_dir
from carelake.sinks.files import write_dated
from carelake.sources.tables import read_or_empty, read_raw

MAX_AGE_DAYS = 60
MONTHLY_RUNS = [dt.date(2024, month, 1) for month in range(1, 13)]
#: A stored answer: the raw response, why it was asked for, and the run that did.
ANSWERS = "npi bigint, reason string, response_id bigint, fetched_at timestamp, http_status int, body string, outcome string, dt date"


def due_lookups(keys: DataFrame, answers: DataFrame, day: dt.date, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """The NPIs to ask for on ``day`` and why: FIRST (never asked), RETRY (the last
    lookup gave nothing usable) or STALE (the last usable answer is too old)."""
    usable = F.col("outcome").isin(*USABLE_OUTCOMES)
    latest = answers.where(F.col("dt") < F.lit(day)).groupBy("npi").agg(
        F.max(F.when(usable, F.col("dt"))).alias("_usable_on"), F.max_by(usable, "dt").alias("_last_usable"))
    reason = (
        F.when(F.col("_last_usable").isNull(), F.lit("FIRST")).when(~F.col("_last_usable"), F.lit("RETRY")).otherwise(F.lit("STALE"))
    )
    due = F.col("_usable_on").isNull() | (F.datediff(F.lit(day), "_usable_on") > max_age_days)
    return keys.join(latest, "npi", "left").where(due).select("npi", reason.alias("reason"))


def refresh_answers(keys: DataFrame, store: str, look_up: Lookup, day: dt.date, max_age_days: int = MAX_AGE_DAYS) -> int:
    """Ask for all due NPIs among ``keys`` and store the answers; returns their number.

    Answers lie in ``store`` by run date. A repeated run looks at earlier days only, so
    it asks for the same NPIs again and replaces its own answers.
    """
    spark = keys.sparkSession
    shared_dir(spark)
    due = due_lookups(keys, read_or_empty(spark, store, ANSWERS), day, max_age_days).checkpoint()  # asked for once
    found = look_up(due.select("npi"), day).select("npi", "response_id", "fetched_at", "http_status", "body")
    answers = due.join(found, "npi", "left").withColumn("outcome", outcome("http_status", "body"))
    columns = [c.split()[0] for c in ANSWERS.split(", ")]
    return write_dated(answers.withColumn("dt", F.lit(day)).select(*columns), store)


def registry_lookup_cache(
    spark: SparkSession, root: str, days: Sequence[dt.date] = MONTHLY_RUNS, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """All lookups of a year of monthly runs over the providers' latest extracts."""
    ensure_utc(spark)
    store = run_dir(spark, "registry_lookup_cache")
    keys = lookup_keys(silver.latest_extract(read_raw(spark, root, "hosp_providers")))
    look_up = saved_lookup(read_raw(spark, root, "npi_monthly_responses"))
    for day in days:
        refresh_answers(keys, store, look_up, day, max_age_days)
    return read_or_empty(spark, store, ANSWERS).select("npi", F.col("dt").alias("run_date"), "response_id", "outcome", "reason")
