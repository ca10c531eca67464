"""Load strategies: each returns the next state of a table as a DataFrame.

Parquet tables have no row-level ``MERGE``/``UPDATE``, so every strategy
computes the new state with joins and unions; the caller writes it to a new
location. Two forms exist for the history loads:

* the incremental form (``scd1_upsert``, ``scd2_merge``, ``append_new``)
  applies one batch to a stored target -- one join per daily run;
* the bulk form (``scd2_history``, ``first_version_per_key``) applies many
  ordered batches at once with window functions -- one shuffle for a whole
  backfill instead of one join per batch. Folding the incremental form over
  the batches gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PRESENT = "_in_batch"


def full_refresh(batch: DataFrame) -> DataFrame:
    """The batch replaces the table: source deletes propagate."""
    return batch


def _null_safe_equal(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def _split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.where(~has_null), df.where(has_null)


def _append_unseen_null_keys(target: DataFrame, batch: DataFrame, keys, columns) -> DataFrame:
    """Rows with a NULL key never match by key; they are matched null-safely
    on all business columns so that a replay inserts nothing."""
    _, t_null = _split_null_keys(target, keys)
    _, b_null = _split_null_keys(batch, keys)
    b_null = b_null.dropDuplicates(list(columns))
    return b_null.join(t_null, _null_safe_equal(b_null, t_null, columns), "left_anti")


def scd1_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Type-1 upsert: matched keys take every batch value (a new NULL
    overwrites), except ``insert_only`` columns which keep the stored value;
    new keys are inserted; nothing is deleted.

    ``batch`` must hold at most one row per non-NULL key. ``compare`` lists the
    business columns used to match NULL-key rows (default: all columns).
    """
    columns = target.columns
    compare = list(compare or [c for c in columns if c not in insert_only])
    t_keyed, _ = _split_null_keys(target, keys)
    b_keyed, _ = _split_null_keys(batch, keys)
    b = b_keyed.select(*[F.col(c).alias(f"_b_{c}") for c in columns]).withColumn(_PRESENT, F.lit(True))
    cond = reduce(lambda a, c: a & c, [t_keyed[k] == b[f"_b_{k}"] for k in keys])
    joined = t_keyed.join(b, cond, "full_outer")
    present = F.coalesce(F.col(_PRESENT), F.lit(False))
    out = []
    for c in columns:
        if c in insert_only:
            stored = t_keyed[keys[0]].isNotNull()
            out.append(F.when(stored, t_keyed[c]).otherwise(F.col(f"_b_{c}")).alias(c))
        else:
            out.append(F.when(present, F.col(f"_b_{c}")).otherwise(t_keyed[c]).alias(c))
    merged = joined.select(*out)
    unseen = _append_unseen_null_keys(target, batch.select(*columns), keys, compare)
    _, t_null = _split_null_keys(target, keys)
    return merged.unionByName(t_null).unionByName(unseen)


def append_new(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Insert batch rows whose key the target lacks; stored rows never change.

    ``batch`` must hold at most one row per non-NULL key. The first version of
    a key wins.
    """
    columns = target.columns
    compare = list(compare or columns)
    b_keyed, _ = _split_null_keys(batch.select(*columns), keys)
    new = b_keyed.join(target.select(*keys), list(keys), "left_anti").select(*columns)
    unseen = _append_unseen_null_keys(target, batch.select(*columns), keys, compare)
    return target.unionByName(new).unionByName(unseen)


def scd2_merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    hash_col: str = "_row_hash",
    sk_col: str | None = None,
    sk_expr=None,
) -> DataFrame:
    """Apply one batch to a type-2 history.

    A key without a current version, or whose current hash differs, gets a
    new version opened at ``as_of``; its previous current version is closed at
    the same ``as_of`` so intervals abut. Keys absent from the batch stay
    current. Re-applying a batch adds nothing. ``batch`` holds the target's
    business columns (without ``is_current``/``effective_*``) and at most one
    row per key. ``sk_expr(df)`` returns the surrogate key of opened versions.
    """
    columns = target.columns
    current = target.where(F.col("is_current"))
    history = target.where(~F.col("is_current"))
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns])
    cond = reduce(lambda a, c: a & c, [current[k] == b[f"_b_{k}"] for k in keys])
    joined = current.join(b, cond, "full_outer")
    has_current = F.col(keys[0]).isNotNull()
    has_batch = F.col(f"_b_{keys[0]}").isNotNull()
    changed = has_batch & (~has_current | (F.col(hash_col) != F.col(f"_b_{hash_col}")))

    kept = joined.where(has_current & ~changed).select(*columns)
    closed = (
        joined.where(has_current & changed)
        .select(*[c for c in columns if c not in ("is_current", "effective_to")], "is_current", "effective_to")
        .withColumn("is_current", F.lit(False))
        .withColumn("effective_to", as_of)
        .select(*columns)
    )
    opened = joined.where(changed).select(*[F.col(f"_b_{c}").alias(c) for c in batch.columns])
    opened = (
        opened.withColumn("is_current", F.lit(True))
        .withColumn("effective_from", as_of)
        .withColumn("effective_to", F.lit(None).cast("timestamp"))
    )
    if sk_col is not None and sk_expr is not None:
        opened = opened.withColumn(sk_col, sk_expr(opened))
    opened = opened.select(*columns)
    return history.unionByName(kept).unionByName(closed).unionByName(opened)


def scd2_history(
    rows: DataFrame,
    keys: Sequence[str],
    batch_time: str,
    hash_col: str = "_row_hash",
) -> DataFrame:
    """Build a type-2 history from many batches in one pass.

    ``rows`` holds one row per (key, batch) with the batch's run time in
    ``batch_time``. Walking each key's batches in time order, a version opens
    whenever the hash differs from the key's previous batch (or on its first
    batch); consecutive versions abut. Returns the rows that open versions
    with ``effective_from``, ``effective_to`` and ``is_current``.
    """
    by_key = Window.partitionBy(*keys).orderBy(F.col(batch_time))
    opened = (
        rows.withColumn("_prev_hash", F.lag(hash_col).over(by_key))
        .where(F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col(hash_col)))
        .drop("_prev_hash")
    )
    return (
        opened.withColumn("effective_from", F.col(batch_time))
        .withColumn("effective_to", F.lead(batch_time).over(by_key))
        .withColumn("is_current", F.col("effective_to").isNull())
    )


def scd2_apply(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    batch_time: str,
    hash_col: str = "_row_hash",
    sk_col: str | None = None,
    sk_expr=None,
) -> DataFrame:
    """Apply many ordered batches to a stored type-2 history in one pass.

    ``rows`` holds one row per (key, batch) with the target's business
    columns and the batch run time. Batches at or before a key's current
    version start are already reflected and are skipped, so replaying landed
    batches adds nothing; later batches open versions where the fingerprint
    changes, and the current version is closed at the first of them.

    Only versions whose key is in ``rows`` are sorted with them; all others are passed on
    as they are, so a small batch does not shuffle a large history.
    """
    columns = target.columns
    stored = target.where(F.col("is_current"))
    history = target.where(~F.col("is_current"))
    arrived = rows.select(*keys).distinct()
    untouched = stored.join(arrived, _null_safe_equal(stored, arrived, keys), "left_anti")
    current = stored.join(arrived, _null_safe_equal(stored, arrived, keys), "left_semi")
    starts = current.select(*keys, F.col("effective_from").alias("_cur_from"))
    pending = (
        rows.join(starts, list(keys), "left")
        .where(F.col("_cur_from").isNull() | (F.col(batch_time) > F.col("_cur_from")))
        .drop("_cur_from")
        .withColumn("_stored", F.lit(False))
    )
    business = [c for c in rows.columns if c != batch_time]
    seed = current.select(
        *business, F.col("effective_from").alias(batch_time),
        *[c for c in columns if c not in business and c not in ("effective_from", "effective_to", "is_current")],
    ).withColumn("_stored", F.lit(True))
    for c in seed.columns:
        if c not in pending.columns:
            pending = pending.withColumn(c, F.lit(None).cast(seed.schema[c].dataType))
    combined = seed.unionByName(pending.select(*seed.columns))
    versions = scd2_history(combined, keys, batch_time, hash_col)
    if sk_col is not None and sk_expr is not None:
        versions = versions.withColumn(
            sk_col, F.when(F.col("_stored"), F.col(sk_col)).otherwise(sk_expr(versions))
        )
    return history.unionByName(untouched).unionByName(versions.select(*columns))


def snapshot_diff(
    current: DataFrame,
    previous: DataFrame | None,
    key: str,
    compare: str,
    label: str = "change_type",
) -> DataFrame:
    """Label each current row NEW, UPDATED or UNCHANGED against ``previous``.

    UPDATED needs both compared values non-NULL and different; a NULL on
    either side reads as UNCHANGED. Without a previous snapshot every row is
    NEW. Keys only in ``previous`` are not reported.
    """
    if previous is None:
        return current.withColumn(label, F.lit("NEW"))
    prev = previous.select(F.col(key).alias("_prev_key"), F.col(compare).alias("_prev_cmp"))
    prev = prev.dropDuplicates(["_prev_key"])
    joined = current.join(prev, current[key] == prev["_prev_key"], "left")
    change = (
        F.when(F.col("_prev_key").isNull(), F.lit("NEW"))
        .when(
            F.col(compare).isNotNull() & F.col("_prev_cmp").isNotNull() & (F.col(compare) != F.col("_prev_cmp")),
            F.lit("UPDATED"),
        )
        .otherwise(F.lit("UNCHANGED"))
    )
    return joined.withColumn(label, change).drop("_prev_key", "_prev_cmp")
