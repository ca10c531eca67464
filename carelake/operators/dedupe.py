"""Duplicate removal and one-row-per-key reductions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import col


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed; NULLs compare equal.

    Planned as a hash aggregate with a map-side partial step, so a row that is
    repeated millions of times is collapsed before the shuffle.
    """
    return df.dropDuplicates()


def first_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    rank_col: str = "_rn",
) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``row_number() = 1`` is planned with a partial group limit before the
    exchange: every map task keeps only its best row per key, so a hot key
    ships at most one row per input partition. NULL keys form one group.
    """
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def distinct_projection(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()
