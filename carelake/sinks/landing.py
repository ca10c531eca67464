"""Landed extracts of one source table, with a manifest of all batches.

Every extract is one batch: JSON lines under ``load_date=/run_id=`` and a row in
the manifest beside the folder, written after the data. An extract without rows has no data
file, but it has its manifest row, so it reads as an empty batch and not as the
batch before it. A batch without a manifest row was never finished and is not read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import epoch_ms_to_date
from carelake.sinks.files import append_table, write_landing_batch
from carelake.sources.tables import read_or_empty

MANIFEST = T.StructType([
    T.StructField("load_date", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("landed_until", T.DateType()),
    T.StructField("row_count", T.LongType()),
])


class Batch(NamedTuple):
    """``landed_until`` is the last day whose rows the extract covers."""

    load_date: str
    run_id: str
    landed_until: dt.date | None
    row_count: int


class LandedTable:
    """The landing folder of one source's table. One run at a time writes to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._batches: list[Batch] | None = None

    def batches(self) -> list[Batch]:
        """All finished batches, oldest first: a row per run, so it is safe to collect."""
        if self._batches is None:
            rows = read_or_empty(self.spark, f"{self.root}_manifest", MANIFEST).collect()
            self._batches = sorted((Batch(*r) for r in rows), key=lambda b: b[:2])
        return self._batches

    def land(self, rows: DataFrame, load_date: dt.date, run_id: str, landed_until: dt.date | None = None) -> int:
        """Write ``rows`` as a batch; returns their number."""
        known = self.batches()
        count = write_landing_batch(rows, self.root, load_date, run_id)
        batch = Batch(str(load_date), run_id, landed_until, count)
        append_table(self.spark.createDataFrame([batch], MANIFEST), f"{self.root}_manifest")
        self._batches = sorted([*known, batch], key=lambda b: b[:2])
        return count

    def read(self, schema: T.StructType, batches: Sequence[Batch] | None = None) -> DataFrame:
        """The rows of ``batches``, by default of the newest one, in the types of ``schema``.

        Only the folders of these batches are listed and read.
        """
        batches = self.batches()[-1:] if batches is None else batches
        folders = [f"{self.root}/load_date={b.load_date}/run_id={b.run_id}" for b in batches if b.row_count]
        if not folders:
            return self.spark.createDataFrame([], schema)
        dates = {f.name for f in schema.fields if isinstance(f.dataType, T.DateType)}
        as_landed = T.StructType([T.StructField(f.name, T.LongType() if f.name in dates else f.dataType) for f in schema.fields])
        landed = self.spark.read.schema(as_landed).option("mode", "FAILFAST").json(folders)
        return landed.select(*[epoch_ms_to_date(f.name).alias(f.name) if f.name in dates else F.col(f.name) for f in schema.fields])
