"""Source-system readers for the daily extract.

A reader returns the rows of one source table, or ``None`` when the source
does not have it. ``LandedTables`` reads the raw landing tables of a root
folder (each hospital's rows of ``hosp_<table>``, or its own patient table);
``JdbcTables`` reads the hospital databases directly. Filters applied to the
returned DataFrame are pushed to Parquet or to the database.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.tables import PATIENT_TABLES, read_raw

HOSPITAL_TABLES = ("departments", "providers", "encounters", "transactions")


class LandedTables:
    """The raw tables of ``root`` standing for the source databases, as they were
    on the day ``until`` if it is given."""

    def __init__(self, spark: SparkSession, root: str, until: dt.date | None = None):
        self.spark, self.root, self.until = spark, root, until

    def read(self, datasource: str, tablename: str) -> DataFrame | None:
        if tablename == "patients":
            name = PATIENT_TABLES.get(datasource)
            return None if name is None else self._landed(name)
        if tablename in HOSPITAL_TABLES:
            return self._landed(f"hosp_{tablename}").where(F.col("datasource") == F.lit(datasource))
        return None

    def _landed(self, name: str) -> DataFrame:
        rows = read_raw(self.spark, self.root, name)
        return rows if self.until is None else rows.where(F.col("landing_date") <= F.lit(self.until))


def as_landed(rows: DataFrame, datasource: str, day: dt.date) -> DataFrame:
    """Source rows with the two columns that landed rows have and a database lacks:
    the hospital and the day of the extract."""
    added = {"datasource": F.lit(datasource), "landing_date": F.lit(day)}
    return rows.withColumns({name: value for name, value in added.items() if name not in rows.columns})


@dataclass
class JdbcTables:
    """Tables of each source's database, read in parallel.

    ``connections`` maps a source name to JDBC options (url, user, password,
    driver); ``partitioning`` optionally maps a table name to
    (column, lower, upper, partitions) so large tables are read by several
    tasks instead of one.
    """

    spark: SparkSession
    connections: dict
    tables: tuple = ("departments", "providers", "patients", "encounters", "transactions")
    partitioning: dict = field(default_factory=dict)
    schema: str = "public"

    def read(self, datasource: str, tablename: str) -> DataFrame | None:
        options = self.connections.get(datasource)
        if options is None or tablename not in self.tables:
            return None
        reader = self.spark.read.format("jdbc").options(**options).option(
            "dbtable", f"{self.schema}.{tablename}")
        if tablename in self.partitioning:
            column, lower, upper, parts = self.partitioning[tablename]
            reader = reader.option("partitionColumn", column).option("lowerBound", lower).option(
                "upperBound", upper).option("numPartitions", parts)
        return reader.load()
