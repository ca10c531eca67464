"""Config-driven daily extract of the hospital source tables to landing.

For every active ingest entry: a full load takes the source's latest extract,
an incremental load the rows modified after the table's watermark minus a
one-day look-back. Each extract is written as JSON lines (dates as epoch
milliseconds) under ``<landing>/<source>/<table>/load_date=/run_id=`` and listed in
the table's manifest; earlier batches stay. A failing table is
reported and logged but never stops the others. Successful tables get an
audit row -- immediately, or, with ``defer_audit``, only once the caller's
silver load succeeded, so a run that stops in between is extracted again.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import schemas
from carelake.session import ensure_utc, run_dir
from carelake.sinks.files import append_table
from carelake.sinks.landing import LandedTable
from carelake.sources.control import all_watermarks, modified_after, normalised_load_type
from carelake.sources.extract import LandedTables, as_landed
from carelake.sources.tables import landed_schema, read_raw

STATUS_SCHEMA = "datasource string, tablename string, load_type string, status string, record_count bigint"


@dataclass
class IngestResult:
    """One status row per active entry, the audit rows of successful tables
    (already written unless deferred), and the (source, table, run id) of each landed batch."""

    status: DataFrame
    audit_rows: list
    landed: list[tuple[str, str, str]] = field(default_factory=list)


class RunLog:
    """INFO, SUCCESS and ERROR events of a run, saved as one table."""

    def __init__(self, run_id: str):
        self.run_id, self.events = run_id, []
        self._lock = threading.Lock()

    def log(self, event_type: str, message: str, datasource=None, table=None) -> None:
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        with self._lock:
            self.events.append((now, event_type, message, datasource, table, self.run_id))

    def save(self, spark: SparkSession, path: str) -> int:
        return append_table(spark.createDataFrame(self.events, schemas.RUN_LOG), path)


def extract_table(reader, datasource: str, tablename: str, load_type: str, watermark_col, mark):
    """The rows to land for one entry, or (None, reason) when it cannot run."""
    if load_type not in ("full", "incremental"):
        return None, f"unknown load type {load_type!r}"
    df = reader.read(datasource, tablename)
    if df is None:
        return None, f"source {datasource} has no table {tablename}"
    if load_type == "full":
        if "landing_date" in df.columns:
            # Full extracts replace each other: the newest one is the table.
            latest = df.agg(F.max("landing_date")).first()[0]
            df = df.where(F.col("landing_date") == F.lit(latest))
        return df, None
    if load_type == "incremental":
        column = (watermark_col or "").strip().lower()
        if not column or column not in df.columns:
            return None, f"watermark column {watermark_col!r} missing in {tablename}"
        return df.where(modified_after(mark, column, data_type=df.schema[column].dataType)), None


def ingest(
    spark: SparkSession,
    config: DataFrame,
    audit: DataFrame,
    reader,
    landing_root: str,
    audit_path: str,
    log_path: str,
    run_time: dt.datetime | None = None,
    defer_audit: bool = False,
    parallelism: int = 4,
) -> IngestResult:
    """Extract every active table and land it.

    The ingest list and the watermarks are small (one row per configured
    table) and are read on the driver; every extract and write is
    distributed.
    """
    ensure_utc(spark)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    run_id = f"{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    log = RunLog(run_id)
    entries = config.where(F.col("is_active") == "1").select(
        "datasource", "tablename", normalised_load_type().alias("load_type"), "watermark"
    ).collect()
    marks = all_watermarks(config, audit)

    def one(number, e):
        ds, table, lt = e["datasource"], e["tablename"], e["load_type"]
        batch = f"{run_id}-{number:03d}"
        log.log("INFO", f"extract {table} ({lt})", ds, table)
        try:
            df, reason = extract_table(reader, ds, table, lt, e["watermark"], marks.get((ds, table)))
            if df is None:
                raise ValueError(reason)
            rows = as_landed(df, ds, run_time.date())
            count = LandedTable(spark, f"{landing_root}/{ds}/{table}").land(rows, run_time.date(), batch)
        except Exception as exc:  # a failing table is reported, never fatal
            log.log("ERROR", f"{type(exc).__name__}: {exc}", ds, table)
            return (ds, table, lt, "FAILED", None), None, None
        log.log("SUCCESS", f"landed {count} rows", ds, table)
        return (ds, table, lt, "SUCCESS", count), (ds, table, lt, count, run_time, "SUCCESS"), (ds, table, batch)

    # Tables are extracted concurrently: each extract is its own Spark job.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes = list(pool.map(one, range(len(entries)), entries))
    status = [outcome[0] for outcome in outcomes]
    audit_rows, landed = ([outcome[i] for outcome in outcomes if outcome[i]] for i in (1, 2))
    if audit_rows and not defer_audit:
        write_audit(spark, audit_rows, audit_path)
    log.save(spark, log_path)
    return IngestResult(spark.createDataFrame(status, STATUS_SCHEMA), audit_rows, landed)


def write_audit(spark: SparkSession, rows: list, audit_path: str) -> int:
    """Append audit rows; their load time becomes the tables' watermark."""
    return append_table(spark.createDataFrame(rows, schemas.AUDIT_LOG), audit_path)


def landing_root_of(out: str) -> tuple[str, str, str]:
    return f"{out}/landing", f"{out}/control/audit_log", f"{out}/control/run_log"


def _run(spark: SparkSession, root: str):
    out = run_dir(spark, "ingest")
    landing, audit_path, log_path = landing_root_of(out)
    result = ingest(
        spark, read_raw(spark, root, "ingest_config"), read_raw(spark, root, "load_audit"),
        LandedTables(spark, root), landing, audit_path, log_path,
    )
    return result, log_path


def hospital_ingest_to_landing(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily extract and return one status row per active entry."""
    result, _ = _run(spark, root)
    return result.status


def ingest_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily extract and return its event log as a table."""
    _, log_path = _run(spark, root)
    return spark.read.schema(schemas.RUN_LOG).parquet(log_path)


def read_landing(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """The newest landing batch of one table, with dates decoded. A table never
    landed, or whose newest extract had no rows, reads as empty."""
    return LandedTable(spark, table_root).read(schema)


#: Of each table: its key, and the date that says when a row's event took place.
ROW_COLUMNS = {
    "departments": ("deptid", None),
    "providers": ("providerid", None),
    "patients": ("patientid", "dob"),
    "encounters": ("encounterid", "encounterdate"),
    "transactions": ("transactionid", "servicedate"),
}


def landed_rows(spark: SparkSession, landing_root: str, landed: list[tuple[str, str, str]]) -> DataFrame:
    """An index of all rows of the given landed batches: source, table, key, and the
    dates of event and modification in epoch milliseconds, as silver reads them."""
    parts = []
    for source, table, run_id in landed:
        folder = LandedTable(spark, f"{landing_root}/{source}/{table}")
        schema = landed_schema(source, table)
        rows = folder.read(schema, [b for b in folder.batches() if b.run_id == run_id])
        key, event = ROW_COLUMNS[table]
        if table == "patients":
            names = {model: own for own, model in schemas.source_by_name(source).patient_columns.items()}
            key = names[key]
        dates = [F.col(c) if c in schema.names else F.lit(None).cast("long") for c in (event, "modifieddate")]
        parts.append(rows.select(
            F.lit(source).alias("datasource"), F.lit(table).alias("tablename"), F.col(key).alias("source_key"),
            dates[0].alias("event_date"), dates[1].alias("modifieddate")))
    empty = spark.createDataFrame([], "datasource string, tablename string, source_key string, event_date long, modifieddate long")
    return reduce(DataFrame.unionByName, parts, empty)
