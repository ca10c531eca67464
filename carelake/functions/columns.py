"""Key, hash, date, money and flag expressions used across the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_DAY = 86_400_000

# Money is summed in decimal so totals do not depend on row order, then
# returned as double. Six decimals hold every cent amount exactly.
MONEY = T.DecimalType(18, 6)

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_key(prefix: str | Column, c: str | Column) -> Column:
    """Namespace a raw key with its source prefix; NULL stays NULL."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(p, col(c).cast("string"))


def replace_marker(c: str | Column, marker: str | Column, replacement: str | Column) -> Column:
    """Replace every literal occurrence of a source marker (not only a prefix)."""
    m = F.lit(marker) if isinstance(marker, str) else marker
    r = F.lit(replacement) if isinstance(replacement, str) else replacement
    return F.replace(col(c), m, r)


def any_null(columns) -> Column:
    """True when any of the columns is NULL; an empty string passes."""
    return reduce(lambda a, b: a | b, [col(c).isNull() for c in columns])


def null_safe_text(c: str | Column) -> Column:
    return F.coalesce(col(c).cast("string"), F.lit(""))


def row_hash(columns) -> Column:
    """Lower-case hex SHA-256 of the columns joined by '|', NULL read as ''.

    NULLs are coalesced first because ``concat_ws`` would skip them and shift
    the remaining fields.
    """
    return F.sha2(F.concat_ws("|", *[null_safe_text(c) for c in columns]), 256)


def row_prints(columns) -> list[Column]:
    """Two 64-bit hashes that stand for a row of these columns, NULLs equal.

    128 bits tell all rows of a table apart, at a fraction of the row's size.
    """
    values = [*columns, *[col(c).isNull() for c in columns]]
    return [F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit(1), *values).alias("_b")]


def mask_ssn(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the SSN, of '' when NULL. Unsalted: a digest,
    not anonymisation."""
    return F.sha2(null_safe_text(c), 256)


def epoch_ms_to_date(c: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, in any session zone."""
    return F.date_from_unix_date(F.floor(col(c) / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    return F.timestamp_millis(col(c))


def date_to_epoch_ms(c: str | Column) -> Column:
    return F.unix_date(col(c)).cast("bigint") * F.lit(MS_PER_DAY)


def iso_date(c: str | Column) -> Column:
    """Parse ISO 'yyyy-MM-dd' text to a date."""
    return F.to_date(col(c), "yyyy-MM-dd")


def date_start_utc(c: str | Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(col(c)).cast("bigint") * F.lit(86_400))


def report_month(c: str | Column) -> Column:
    """Month bucket 'yyyy-MM' of a date."""
    return F.date_format(col(c), "yyyy-MM")


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def exact_sum(c: str | Column) -> Column:
    """Sum in decimal, returned as double. NULLs are skipped; all NULL gives NULL."""
    return F.sum(money(c)).cast("double")


def safe_divide(a: Column, b: Column) -> Column:
    """NULL on a zero or NULL divisor, like SQL SAFE_DIVIDE."""
    return F.when(b == 0, F.lit(None)).otherwise(F.try_divide(a, b))


def normalise_code(c: str | Column) -> Column:
    """Trim a procedure code; an all-digit code loses its leading zeros."""
    trimmed = F.trim(col(c))
    stripped = F.regexp_replace(trimmed, r"^0+(?=\d)", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), stripped).otherwise(trimmed)


def fold_text(c: str | Column) -> Column:
    """Trimmed, upper-cased text for name comparison."""
    return F.upper(F.trim(col(c)))


def nulls_last_key(columns) -> list[Column]:
    """Sort expressions comparing columns in order, ascending, NULL last."""
    return [col(c).asc_nulls_last() for c in columns]
