"""Running totals over groups of any size.

A window over a whole group sorts it in one task. Here each group is cut into
buckets of its order key; bucket totals, a small table, are accumulated first,
and rows are only accumulated within their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 8


def add_order(rows: DataFrame, columns: Sequence[str], seed: int = 0, into: str = "_order") -> DataFrame:
    """Add an even pseudo-random order key, 0 to 2^63 - 1, made from ``columns``."""
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c in columns], F.lit(seed))
    return rows.withColumn(into, F.shiftrightunsigned(hashed, 1))


def total_before(rows: DataFrame, group: str, value: Column, order: str = "_order", into: str = "_before") -> DataFrame:
    """Add the sum of ``value`` over the rows of the same group with a lower order key.

    ``order`` is a column from ``add_order``. Null groups are a group. Rows with
    equal keys come in any order, but are each counted once.
    """
    rows = rows.withColumn("_value", value.cast("long")).withColumn(
        "_bucket", F.shiftright(F.col(order), 63 - _BUCKET_BITS).cast("int")
    )
    totals = rows.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_at")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
        .withColumn(into, F.col("_start") + F.col("_within"))
        .drop("_value", "_bucket", "_group", "_at", "_start", "_within")
    )
