"""A versioned store for silver tables on plain Parquet folders.

Tables that are recomputed (histories, upserts, full refreshes) are written to
a new folder per attempt, ``<table>/version=<run>-<attempt>``, so a job never
overwrites the version it reads. Append-only tables write only their new rows, into
a partition of their own per attempt, ``<table>/run_id=<run>-<attempt>``. Nothing stored is ever
replaced: a repeated run appends what is still missing. A write becomes visible only after
its row is appended to the table's commit log (``_commits/<table>``), so a run that
fails midway leaves the previous state readable.

A commit also names the landed batches that it took. Batches that no commit names
are still to be loaded, whichever run landed them.

One job at a time writes to a table; other tables may be written meanwhile. Each table
has a log folder of its own, as a finished write clears the temporary files of all writes
to its folder. A log has one row per run, so it is read on the driver, once per store object.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from carelake.sinks.files import append_table, overwrite_table
from carelake.sources.tables import read_or_empty

COMMITS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("batches", T.ArrayType(T.StringType())),
])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._known: dict[str, list] = {}

    def log_path(self, table: str) -> str:
        return f"{self.root}/_commits/{table}"

    def _commits(self, table: str) -> list:
        if table not in self._known:
            log = read_or_empty(self.spark, self.log_path(table), COMMITS)
            self._known[table] = sorted(log.collect(), key=lambda c: c.committed_at)
        return self._known[table]

    def _commit(self, table: str, run_id: str, folder: str, kind: str, rows: int, batches: Sequence[str]) -> None:
        known = self._commits(table)
        commit = Row(*COMMITS.names)(table, run_id, folder, kind, rows, dt.datetime.now(dt.timezone.utc), list(batches))
        append_table(self.spark.createDataFrame([commit], COMMITS), self.log_path(table))
        self._known[table] = [*known, commit]

    def taken(self, table: str) -> set[str]:
        """The landed batches that ``table`` already holds."""
        return {batch for commit in self._commits(table) for batch in commit.batches or ()}

    def read_latest(self, table: str, schema: T.StructType) -> DataFrame | None:
        """The latest committed version of a recomputed table, or None."""
        commits = self._commits(table)
        if not commits:
            return None
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/{commits[-1].folder}")

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame | None:
        """Every committed row of an append-only table, or None when nothing is committed."""
        commits = self._commits(table)
        if not commits:
            return None
        folders = [f"{self.root}/{table}/{c.folder}" for c in commits if c.row_count]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write_version(self, table: str, df: DataFrame, run_id: str, batches: Sequence[str] = ()) -> tuple[DataFrame, int]:
        """Write a new version of a recomputed table; returns it read back
        and the number of rows written."""
        folder = f"version={run_id}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{table}/{folder}"
        rows = overwrite_table(df, path)
        self._commit(table, run_id, folder, "version", rows, batches)
        return self.spark.read.schema(df.schema).parquet(path), rows

    def append_rows(self, table: str, df: DataFrame, run_id: str, batches: Sequence[str] = ()) -> int:
        """Append new rows of a run; rows that the table has must not be among them."""
        folder = f"run_id={run_id}-{uuid.uuid4().hex[:8]}"
        rows = overwrite_table(df, f"{self.root}/{table}/{folder}")
        self._commit(table, run_id, folder, "append", rows, batches)
        return rows
