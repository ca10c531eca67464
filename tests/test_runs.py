"""The daily run over consecutive days, a repeated day, and the recovery drills."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from carelake import schemas
from carelake.plans import ingest
from carelake.sinks.landing import LandedTable
from carelake.sinks.store import TableStore


def test_an_empty_extract_is_read_as_empty(spark):
    landed = LandedTable(spark, tempfile.mkdtemp(prefix="landed-") + "/departments")
    row = spark.createDataFrame([("hospital_a", "D1", "Old", dt.date(1960, 2, 3))], schemas.RAW_DEPARTMENTS)
    assert landed.land(row, dt.date(2024, 1, 1), "first") == 1
    assert landed.read(schemas.RAW_DEPARTMENTS).collect() == row.collect()
    assert landed.land(row.limit(0), dt.date(2024, 1, 2), "second") == 0
    again = LandedTable(spark, landed.root)
    assert again.read(schemas.RAW_DEPARTMENTS).count() == 0
    assert again.read(schemas.RAW_DEPARTMENTS, again.batches()).count() == 1


def test_tables_are_stored_at_the_same_time(spark):
    """Each table has one writer; all write at once."""
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    row = spark.createDataFrame([(1,)], "n int")

    def write(table):
        return sum(store.append_rows(table, row, f"run{n}") for n in range(4))

    tables = [f"table{n}" for n in range(8)]
    with ThreadPoolExecutor(len(tables)) as pool:
        assert list(pool.map(write, tables)) == [4] * len(tables)
    assert [TableStore(spark, root).read_appended(t, row.schema).count() for t in tables] == [4] * len(tables)
