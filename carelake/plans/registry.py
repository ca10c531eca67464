"""Provider-registry jobs: lookups, dated snapshots, validation and changes.

The registry is looked up once per distinct provider NPI. Lookups arrive as
raw responses (status and body) -- from the live service through
``enrich_distinct_keys`` or from a table of saved responses -- and are
flattened with built-in JSON functions, so only the HTTP call itself runs in
Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import schemas
from carelake.functions.columns import fold_text
from carelake.functions.registry import FOUND, USABLE_OUTCOMES, first_result, outcome, parsed_body, record_fields
from carelake.operators.dedupe import first_per_key
from carelake.operators.loads import snapshot_diff
from carelake.plans import silver
from carelake.session import ensure_utc, run_dir
from carelake.sinks.files import write_dated
from carelake.sources.tables import read_raw

DEFAULT_RUN_DATE = dt.date(2024, 12, 31)
SNAPSHOT_COLUMNS = schemas.NPI_SNAPSHOT.fieldNames()


def _day(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


# ---------------------------------------------------------------- flatten

def build_registry_response_flatten(responses: DataFrame) -> DataFrame:
    """Every saved response as typed fields with its outcome; record fields
    are set only for found records."""
    found = F.col("outcome") == F.lit(FOUND)
    with_outcome = responses.withColumn("outcome", outcome("http_status", "body"))
    fields = record_fields("body")
    return with_outcome.select(
        "response_id", "npi", "fetched_at", "outcome",
        *[F.when(found, fields[name]).alias(name) for name in
          ("enumeration_type", "first_name", "last_name", "organization_name", "position", "last_updated")],
        F.when(found, fields["taxonomy_count"]).cast("int").alias("taxonomy_count"),
    )


def registry_response_flatten(spark: SparkSession, root: str) -> DataFrame:
    return build_registry_response_flatten(read_raw(spark, root, "npi_responses"))


# ---------------------------------------------------------------- snapshots

def snapshot_rows(flat: DataFrame) -> DataFrame:
    """Snapshot columns of flattened lookups; every field after the found
    flag is NULL when the record was not found."""
    found = F.col("outcome") == F.lit(FOUND)

    def keep(c: Column) -> Column:
        return F.when(found, c)

    return flat.select(
        F.col("npi").cast("string").alias("npi_id"),
        found.alias("npi_found"),
        keep(F.col("first_name")).alias("npi_first_name"),
        keep(F.col("last_name")).alias("npi_last_name"),
        keep(F.col("organization_name")).alias("npi_organization_name"),
        keep(F.col("position")).alias("npi_position"),
        keep(F.col("last_updated")).alias("npi_last_updated"),
        keep(F.col("enumeration_type")).alias("enumeration_type"),
        keep(F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss")).alias("refreshed_at"),
        F.to_date("fetched_at").alias("dt"),
    )


def build_daily_snapshots(responses: DataFrame) -> DataFrame:
    """One snapshot row per (fetch day, npi) from the day's latest fetch."""
    flat = build_registry_response_flatten(responses).withColumn("_day", F.to_date("fetched_at"))
    latest = first_per_key(
        flat, ["_day", "npi"], [F.col("fetched_at").desc_nulls_last(), F.col("response_id").desc_nulls_last()]
    )
    return snapshot_rows(latest)


def _start(day: dt.date | str) -> dt.datetime:
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def fetched_on(day: dt.date | str) -> Column:
    """Fetched on ``day`` in UTC. Compares the bare column, so that the scan skips other days."""
    return (F.col("fetched_at") >= F.lit(_start(day))) & (F.col("fetched_at") < F.lit(_start(day) + dt.timedelta(days=1)))


def build_npi_snapshot(responses: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The snapshot for run date D: NPIs fetched on day D (UTC)."""
    return build_daily_snapshots(responses.where(fetched_on(run_date))).select(*SNAPSHOT_COLUMNS)


def npi_snapshot(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return build_npi_snapshot(read_raw(spark, root, "npi_responses"), run_date)


def previous_snapshot(responses: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The snapshot of the latest earlier day with any fetch (empty if none).

    The day is found first, from the one column, so that only its responses are read
    and parsed.
    """
    earlier = responses.where(F.col("fetched_at") < F.lit(_start(run_date)))
    day = earlier.agg(F.to_date(F.max("fetched_at"))).first()[0]
    return responses.sparkSession.createDataFrame([], schemas.NPI_SNAPSHOT) if day is None else build_npi_snapshot(responses, day)


def build_npi_change_detection(current: DataFrame, previous: DataFrame) -> DataFrame:
    return snapshot_diff(current, previous, "npi_id", "npi_last_updated").select(
        *SNAPSHOT_COLUMNS, "change_type"
    )


def npi_change_detection(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    responses = read_raw(spark, root, "npi_responses")
    return build_npi_change_detection(
        build_npi_snapshot(responses, run_date), previous_snapshot(responses, run_date)
    )


# ---------------------------------------------------------------- validation

def providers_as_of(raw_providers: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each hospital's latest full provider extract not after the run date."""
    return silver.latest_extract(raw_providers.where(F.col("landing_date") <= _day(run_date)))


def build_npi_validation(providers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each provider row checked against the snapshot: name match and status.

    Names compare upper-cased, untrimmed, with SQL NULL logic; a NULL match
    reads as not found.
    """
    internal = providers.select(
        "providerid",
        F.col("firstname").alias("internal_firstname"),
        F.col("lastname").alias("internal_lastname"),
        F.col("specialization").alias("internal_specialization"),
        F.col("deptid").alias("internal_deptid"),
        F.col("npi").alias("internal_npi"),
        F.col("datasource").alias("_source_system"),
    )
    joined = internal.join(snapshot, internal["internal_npi"].cast("string") == snapshot["npi_id"], "left")
    name_match = (F.upper("internal_firstname") == F.upper("npi_first_name")) & (
        F.upper("internal_lastname") == F.upper("npi_last_name")
    )
    found = F.col("npi_found")
    status = (
        F.when(found & F.col("name_match"), F.lit("VALID"))
        .when(found & ~F.col("name_match"), F.lit("NAME_MISMATCH"))
        .otherwise(F.lit("NPI_NOT_FOUND"))
    )
    return (
        joined.withColumn("name_match", name_match)
        .withColumn("validation_status", status)
        .select(*internal.columns, *SNAPSHOT_COLUMNS, "name_match", "validation_status")
    )


def npi_validation(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return build_npi_validation(
        providers_as_of(read_raw(spark, root, "hosp_providers"), run_date),
        npi_snapshot(spark, root, run_date),
    )


def build_npi_validation_summary(validation: DataFrame) -> DataFrame:
    counts = validation.groupBy("_source_system", "validation_status").agg(
        F.count(F.lit(1)).alias("provider_rows"),
        F.count_distinct("providerid").alias("distinct_providers"),
    )
    per_source = Window.partitionBy("_source_system")
    return counts.withColumn(
        "share", F.col("provider_rows") / F.sum("provider_rows").over(per_source)
    )


def npi_validation_summary(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return build_npi_validation_summary(npi_validation(spark, root, run_date))


# ---------------------------------------------------------------- lookups

def lookup_keys(providers: DataFrame) -> DataFrame:
    """Distinct NPIs worth looking up: NULL and zero are skipped."""
    return providers.select("npi").where(F.col("npi").isNotNull() & (F.col("npi") != 0)).distinct()


RAW_RESPONSE = T.StructType([
    T.StructField("npi", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def enrich_distinct_keys(
    keys: DataFrame,
    fetch: Callable[[int], tuple[int | None, str | None]],
    partitions: int | None = None,
    threads: int = 10,
) -> DataFrame:
    """Look up each distinct key once with ``fetch(npi) -> (status, body)``.

    Keys are spread over ``partitions`` tasks; each task runs a pool of
    ``threads`` concurrent calls over one Arrow batch at a time, so the
    registry sees at most partitions x threads calls in flight. A failed call
    becomes a row with NULL status and its error text: every key yields one
    row, which the flattening step reads as a timeout. ``fetch`` must be
    picklable.
    """
    def call(npi):
        now = pd.Timestamp.now(tz="UTC")
        try:
            status, body = fetch(int(npi))
            return npi, now, status, body, None
        except Exception as exc:  # one bad call must not fail the task
            return npi, now, None, None, f"{type(exc).__name__}: {exc}"

    def run(batches):
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                rows = list(pool.map(call, batch["npi"].tolist()))
                yield pd.DataFrame(rows, columns=["npi", "fetched_at", "http_status", "body", "error"]).astype(
                    {"http_status": "Int32"}
                )

    distinct = keys.select(F.col("npi").cast("long")).distinct()
    if partitions:
        distinct = distinct.repartition(partitions)
    return distinct.mapInPandas(run, RAW_RESPONSE)


#: Asks the registry for distinct NPIs on a day: (npi) to (npi, response_id, fetched_at, http_status, body);
#: an NPI without a row timed out.
Lookup = Callable[[DataFrame, dt.date], DataFrame]


def saved_lookup(responses: DataFrame) -> Lookup:
    """Answers from a table of saved responses: each NPI's last one of the day."""

    def look_up(keys: DataFrame, day: dt.date) -> DataFrame:
        asked = responses.where(fetched_on(day)).join(keys, "npi", "left_semi")
        return first_per_key(asked, ["npi"], [F.desc("fetched_at"), F.desc("response_id")])

    return look_up


def live_lookup(fetch: Callable[[int], tuple[int | None, str | None]], partitions: int | None = None) -> Lookup:
    """Answers from the registry itself; see ``enrich_distinct_keys``."""

    def look_up(keys: DataFrame, day: dt.date) -> DataFrame:
        return enrich_distinct_keys(keys, fetch, partitions).withColumn("response_id", F.lit(None).cast("long"))

    return look_up


# ---------------------------------------------------------------- daily job

def build_npi_validation_run(
    spark: SparkSession,
    raw_providers: DataFrame,
    responses: DataFrame,
    out_root: str,
    run_date=DEFAULT_RUN_DATE,
    look_up: Lookup | None = None,
) -> DataFrame:
    """Write the snapshot, validation and change datasets for one run date.

    The registry is asked once for each distinct NPI of the providers landed by then,
    empty ones left out: by ``look_up``, or by default from the saved ``responses``.

    Each dataset is partitioned by ``dt`` and only its ``dt = D`` partition is
    replaced. The snapshot is written once and read back, so validation and
    change detection see the same lookups. Returns one row per dataset with
    the number of rows written.
    """
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    counts = {}
    keys = lookup_keys(raw_providers.where(F.col("landing_date") <= F.lit(day)))
    answers = (look_up or saved_lookup(responses))(keys, day)
    snap = snapshot_rows(build_registry_response_flatten(answers)).select(*SNAPSHOT_COLUMNS).withColumn("dt", F.lit(day))
    counts["npi_snapshot"] = write_dated(snap, f"{out_root}/npi_snapshot")
    stored = (
        spark.read.schema(T.StructType(list(schemas.NPI_SNAPSHOT.fields) + [T.StructField("dt", T.DateType())]))
        .parquet(f"{out_root}/npi_snapshot")
        .where(F.col("dt") == F.lit(day))
        .select(*SNAPSHOT_COLUMNS)
    )
    validation = build_npi_validation(providers_as_of(raw_providers, day), stored)
    counts["npi_validation"] = write_dated(validation.withColumn("dt", F.lit(day)), f"{out_root}/npi_validation")
    changes = build_npi_change_detection(stored, _previous_for_run(spark, responses, f"{out_root}/npi_snapshot", day))
    counts["npi_change_detection"] = write_dated(
        changes.withColumn("dt", F.lit(day)), f"{out_root}/npi_change_detection"
    )
    rows = [(name, day, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "dataset string, dt date, row_count bigint")


def _previous_for_run(spark: SparkSession, responses: DataFrame, dataset: str, day: dt.date) -> DataFrame:
    """The previous snapshot for a run: the stored partition of the latest
    earlier fetch day when the dataset has it, else rebuilt from the saved
    responses of that day."""
    prev_day = responses.where(F.to_date("fetched_at") < F.lit(day)).agg(F.max(F.to_date("fetched_at"))).first()[0]
    if prev_day is None:
        return spark.createDataFrame([], schemas.NPI_SNAPSHOT)
    stored = read_previous_snapshot(spark, dataset, day)
    if stored is not None:
        with_dt = T.StructType(list(schemas.NPI_SNAPSHOT.fields) + [T.StructField("dt", T.DateType())])
        on_day = spark.read.schema(with_dt).parquet(dataset).where(F.col("dt") == F.lit(prev_day))
        if on_day.limit(1).count() > 0:
            return on_day.select(*SNAPSHOT_COLUMNS)
    return previous_snapshot(responses, day)


def npi_validation_run(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    ensure_utc(spark)
    return build_npi_validation_run(
        spark,
        read_raw(spark, root, "hosp_providers"),
        read_raw(spark, root, "npi_responses"),
        run_dir(spark, "npi_validation_run"),
        run_date,
    )


# ---------------------------------------------------------------- provider checks

def current_providers(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_providers(spark, root).where(F.col("is_current"))


def build_npi_shared_across_hospitals(current: DataFrame) -> DataFrame:
    """NPIs held by current providers of both hospitals."""
    held = current.where(F.col("npi").isNotNull() & (F.col("npi") != "0"))
    pairs = held.groupBy("npi", "provider_id", "_source_system").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.max(F.col("first_name").isNull() | F.col("last_name").isNull()).alias("_null_name"),
        F.min(fold_text("first_name")).alias("_f_min"), F.max(fold_text("first_name")).alias("_f_max"),
        F.min(fold_text("last_name")).alias("_l_min"), F.max(fold_text("last_name")).alias("_l_max"),
    )
    per_npi = pairs.groupBy("npi").agg(
        F.count(F.lit(1)).alias("provider_count"),
        F.array_sort(F.collect_list("provider_id")).alias("provider_ids"),
        F.count_distinct("_source_system").alias("_hospitals"),
        F.max("_null_name").alias("_null_name"),
        F.min("_f_min").alias("_f_min"), F.max("_f_max").alias("_f_max"),
        F.min("_l_min").alias("_l_min"), F.max("_l_max").alias("_l_max"),
        F.collect_set("_source_system").alias("_sources"),
    )
    both = F.array_contains("_sources", schemas.HOSPITAL_A.name) & F.array_contains(
        "_sources", schemas.HOSPITAL_B.name
    )
    agree = (~F.col("_null_name")) & (F.col("_f_min") == F.col("_f_max")) & (F.col("_l_min") == F.col("_l_max"))
    return per_npi.where(both).select(
        "npi", "provider_count", "provider_ids", F.coalesce(agree, F.lit(False)).alias("names_agree")
    )


def npi_shared_across_hospitals(spark: SparkSession, root: str) -> DataFrame:
    return build_npi_shared_across_hospitals(current_providers(spark, root))


def build_provider_npi_conflicts(current: DataFrame) -> DataFrame:
    """Current providers whose NPI is missing, malformed, or shared with a
    differently named provider.

    Name conflicts are found without pairing versions: a version conflicts
    when its NPI has more versions than those carrying exactly its own
    (non-NULL) folded name.
    """
    base = current.select(
        "provider_id", "_source_system", "npi",
        fold_text("first_name").alias("_f"), fold_text("last_name").alias("_l"),
    )
    missing = base.where(F.col("npi").isNull() | (F.col("npi") == "0")).withColumn("problem", F.lit("MISSING"))
    malformed = base.where(
        F.col("npi").isNotNull() & (F.col("npi") != "0") & ~F.col("npi").rlike("^[0-9]{10}$")
    ).withColumn("problem", F.lit("MALFORMED"))
    keyed = base.where(F.col("npi").isNotNull())
    per_npi = keyed.groupBy("npi").agg(F.count(F.lit(1)).alias("_n"))
    per_name = keyed.where(F.col("_f").isNotNull() & F.col("_l").isNotNull()).groupBy("npi", "_f", "_l").agg(
        F.count(F.lit(1)).alias("_same")
    )
    conflicts = (
        keyed.join(per_npi, "npi")
        .join(per_name, ["npi", "_f", "_l"], "left")
        .where(F.col("_n") - F.coalesce(F.col("_same"), F.lit(1)) >= 1)
        .withColumn("problem", F.lit("NAME_CONFLICT"))
    )
    cols = ["provider_id", "_source_system", "npi", "problem"]
    return missing.select(*cols).unionByName(malformed.select(*cols)).unionByName(conflicts.select(*cols))


def provider_npi_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return build_provider_npi_conflicts(current_providers(spark, root))


def build_npi_refresh_due(
    raw_providers: DataFrame, responses: DataFrame, run_date=DEFAULT_RUN_DATE, max_age_days: int = 1
) -> DataFrame:
    """Provider NPIs whose last usable lookup is missing or too old."""
    day = _day(run_date)
    keys = lookup_keys(providers_as_of(raw_providers, run_date))
    usable = (
        build_registry_response_flatten(responses)
        .where(F.col("outcome").isin(*USABLE_OUTCOMES) & (F.to_date("fetched_at") <= day))
        .groupBy("npi")
        .agg(F.max(F.to_date("fetched_at")).alias("last_usable_day"))
    )
    joined = keys.join(usable, "npi", "left").withColumn(
        "days_since", F.datediff(day, F.col("last_usable_day")).cast("int")
    )
    return joined.where(F.col("last_usable_day").isNull() | (F.col("days_since") > max_age_days)).select(
        "npi", "last_usable_day", "days_since"
    )


def npi_refresh_due(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, max_age_days: int = 1) -> DataFrame:
    return build_npi_refresh_due(
        read_raw(spark, root, "hosp_providers"), read_raw(spark, root, "npi_responses"), run_date, max_age_days
    )


# ---------------------------------------------------------------- drift

def build_registry_record_drift(responses: DataFrame) -> DataFrame:
    """How each NPI's registry record moved across snapshot days.

    Daily snapshots (one row per day and NPI) are compared with the NPI's
    previous snapshot day: ``FIRST_SEEN``, ``FOUND_CHANGED`` (found flag
    flipped), ``NAME_CHANGED`` (first or last name differs, NULL-safe) or
    ``UPDATED`` (only the last-update stamp differs). Days without a change
    are not reported.
    """
    snaps = build_daily_snapshots(responses)
    w = Window.partitionBy("npi_id").orderBy("dt")
    prev = {c: F.lag(c).over(w) for c in ("dt", "npi_found", "npi_first_name", "npi_last_name", "npi_last_updated")}
    out = snaps.select(
        "npi_id", "dt", "npi_found", "npi_first_name", "npi_last_name", "npi_last_updated",
        *[v.alias(f"prev_{k}") for k, v in prev.items()],
    )

    def differs(c):
        return ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))

    change = (
        F.when(F.col("prev_dt").isNull(), F.lit("FIRST_SEEN"))
        .when(differs("npi_found"), F.lit("FOUND_CHANGED"))
        .when(differs("npi_first_name") | differs("npi_last_name"), F.lit("NAME_CHANGED"))
        .when(differs("npi_last_updated"), F.lit("UPDATED"))
    )
    return out.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "npi_id", "dt", "change", F.col("prev_dt").alias("previous_dt"),
        F.col("prev_npi_first_name").alias("previous_first_name"), "npi_first_name",
        F.col("prev_npi_last_name").alias("previous_last_name"), "npi_last_name",
        F.col("prev_npi_last_updated").alias("previous_last_updated"), "npi_last_updated",
    )


def registry_record_drift(spark: SparkSession, root: str) -> DataFrame:
    return build_registry_record_drift(read_raw(spark, root, "npi_responses"))


def build_provider_registry_drift(raw_providers: DataFrame, responses: DataFrame) -> DataFrame:
    """Changes of the registry's names and taxonomy for the hospitals' current providers.

    A value is compared with the last one known, in upper case: missed days, failed
    lookups and NULLs in between are passed over.
    """
    providers = silver.latest_extract(raw_providers).select("providerid", F.col("datasource").alias("_source_system"), "npi").distinct()
    asked = responses.join(providers, "npi", "left_semi").withColumn("snapshot_date", F.to_date("fetched_at"))
    daily = first_per_key(asked, ["snapshot_date", "npi"], [F.desc("fetched_at"), F.desc("response_id")])
    found = daily.where(outcome("http_status", "body") == FOUND)
    fields = record_fields("body")
    taxonomies = first_result(parsed_body("body")).getField("taxonomies")
    taxonomy = F.try_element_at(taxonomies, F.lit(1)).getField("desc")
    values = {name: fields[name] for name in ("first_name", "last_name", "organization_name")} | {"taxonomy": taxonomy}
    known = found.select(
        "npi", "snapshot_date",
        F.inline(F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("new_value")) for name, value in values.items()])),
    ).where(F.col("new_value").isNotNull())
    before = F.lag("new_value").over(Window.partitionBy("npi", "attribute").orderBy("snapshot_date"))
    changes = known.withColumn("old_value", before).where(F.upper("old_value") != F.upper("new_value"))
    return changes.join(providers, "npi").select(
        "providerid", "_source_system", "npi", "attribute", "snapshot_date", "old_value", "new_value")


def provider_registry_drift(spark: SparkSession, root: str) -> DataFrame:
    return build_provider_registry_drift(read_raw(spark, root, "hosp_providers"), read_raw(spark, root, "npi_monthly_responses"))


def read_previous_snapshot(spark: SparkSession, dataset: str, run_date=DEFAULT_RUN_DATE) -> DataFrame | None:
    """The latest snapshot partition before the run date in a written dated
    dataset, or None when there is none. Only the partition column is listed
    to find the day, and only that day's files are read. A real read error
    (an unreadable file) raises instead of reading as "no snapshot"."""
    day = _day(run_date)
    with_dt = T.StructType(list(schemas.NPI_SNAPSHOT.fields) + [T.StructField("dt", T.DateType())])
    try:
        stored = spark.read.schema(with_dt).parquet(dataset)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    prev = stored.where(F.col("dt") < day).agg(F.max("dt")).first()[0]
    if prev is None:
        return None
    return stored.where(F.col("dt") == F.lit(prev)).select(*SNAPSHOT_COLUMNS)
