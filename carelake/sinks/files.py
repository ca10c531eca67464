"""Distributed writers. Every writer runs on the executors and reports the
number of rows it wrote through an observation on the same pass, so counting
never re-reads the input."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carelake.functions.columns import date_to_epoch_ms

ROWS_PER_LANDED_FILE = 500_000
#: Digests fill much of the stored tables; unlike the default, this codec halves their hex digits.
COMPRESSION = {"parquet": {"compression": "zstd"}}


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def write_dated(df: DataFrame, path: str, partition: str = "dt", fmt: str = "parquet") -> int:
    """Replace only the partitions present in ``df`` (one run date), keeping
    every other day of the dataset."""
    observed, obs = _observed(df)
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .format(fmt)
        .save(path)
    )
    return _rows(obs)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace a whole table (bronze tables, gold marts)."""
    observed, obs = _observed(df)
    observed.write.mode("overwrite").format(fmt).options(**COMPRESSION.get(fmt, {})).save(path)
    return _rows(obs)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Append rows (audit log, run log, append-only facts)."""
    observed, obs = _observed(df)
    observed.write.mode("append").format(fmt).save(path)
    return _rows(obs)


def encode_dates_as_epoch_ms(df: DataFrame) -> DataFrame:
    """Landing files hold business dates as epoch milliseconds at UTC
    midnight; date columns are encoded before writing JSON."""
    out = df
    for f in df.schema.fields:
        if f.dataType.typeName() == "date":
            out = out.withColumn(f.name, date_to_epoch_ms(f.name))
    return out


def write_landing_batch(df: DataFrame, table_root: str, load_date, run_id: str) -> int:
    """Write one extract as compressed JSON lines under ``load_date=/run_id=``.

    Earlier batches stay in their own partitions (the landing history);
    readers take the newest run. An empty extract writes no data file, only
    the commit marker. A compressed file is read by one task, so its rows are limited.
    """
    observed, obs = _observed(encode_dates_as_epoch_ms(df))
    (
        observed.withColumn("load_date", F.lit(str(load_date)))
        .withColumn("run_id", F.lit(run_id))
        .write.mode("append")
        .partitionBy("load_date", "run_id")
        .option("maxRecordsPerFile", ROWS_PER_LANDED_FILE)
        .json(table_root, compression="gzip")
    )
    return _rows(obs)
