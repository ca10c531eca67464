"""Consistent placement of rows on shards through a lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming its most preferred free
slot, until the table is full. All shards so get the same number of slots, give
or take one, and when a shard is added or removed few slots change hands. A row
hashes to a slot; the table says which shard owns it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, and the bound on the rows that are broadcast.
TABLE_SIZE = 65537


def _numbers(name: str) -> tuple[int, int]:
    digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:], "big")


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for every slot of a table of prime ``size``."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime")
    preferred = []
    for name in shards:
        start, step = _numbers(name)
        preferred.append([start % size, step % (size - 1) + 1])
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        slot, step = preferred[shard]
        while owner[slot] >= 0:
            slot = (slot + step) % size
        owner[slot] = shard
        preferred[shard][0] = (slot + step) % size
    return owner


def assign_shards(
    rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE, into: str = "shard"
) -> DataFrame:
    """Add the name of each row's shard as column ``into``, replacing one of that name.

    Rows with equal keys go to one shard. Rows without a key are spread by
    their whole content, so that many of them do not meet on one shard.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))],
        "`_slot` int, `_owner` string",
    )
    others = [F.col(f"`{c}`") for c in rows.columns]
    hashed = F.when(F.col(f"`{key}`").isNull(), F.xxhash64(*others)).otherwise(F.xxhash64(F.col(f"`{key}`")))
    placed = rows.withColumn("_slot", F.pmod(hashed, F.lit(size)).cast("int")).join(F.broadcast(table), "_slot")
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() != into.lower()]
    return placed.select(*kept, F.col("_owner").alias(into))
