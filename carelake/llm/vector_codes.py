"""Compressing vectors to short codes by product quantisation in whole numbers.

A vector is cut into parts; each part's code is the index of the nearest entry in a
codebook of its position. Codebooks are trained on all vectors by alternating
assignment and averaging.

The nearest entries are found with fixed pivots (LAESA): the distance from each
part to a few pivots is computed once and stored. In each round the distances from
pivots to entries give, by the triangle inequality, a lower bound for the distance
from part to entry. Entries are tried in the order of their bounds, with exact
integer distances, until no bound is below the best distance found.

What the driver holds are the codebooks, whose size is fixed. Each task sends one
sum per entry and part, and sums of whole numbers do not depend on their order, so
a repeated task changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.vector_blocks import is_finite
from carelake.session import run_dir

PIVOTS = 8
#: Components in whole numbers stay within this, so that squared distances fit into 64 bits.
LIMIT = 2**27
_AT_ONCE = 2048
_ENTRIES_AT_ONCE = 8


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def choose_pivots(entries: np.ndarray, number: int) -> np.ndarray:
    """Entries far from each other: each next one is farthest from those chosen."""
    chosen = [0]
    away = _squares(entries, entries[0])
    while len(chosen) < min(number, len(entries)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _squares(entries, entries[chosen[-1]]))
    return entries[chosen]


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squares(parts, pivot) for pivot in pivots], 1).astype(np.float64)).astype(np.float32)


def nearest_entries(parts: np.ndarray, distances: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry to each part, ties to the lower index.

    ``distances`` has those from the parts to the pivots.
    """
    from_pivots = pivot_distances(entries, pivots)
    bounds = np.zeros((len(parts), len(entries)), dtype=np.float32)
    for own, theirs in zip(distances.T, from_pivots.T):
        # Both are rounded; the bound is lowered by more than that.
        gap = np.abs(own[:, None] - theirs) - np.float32(2**-21) * (own[:, None] + theirs)
        np.maximum(bounds, gap, out=bounds)
    order = np.argsort(bounds, axis=1)
    bounds = np.take_along_axis(bounds, order, 1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.zeros(len(parts), dtype=np.int64)
    rows = np.arange(len(parts))
    for first in range(0, len(entries), _ENTRIES_AT_ONCE):
        rows = rows[bounds[rows, first].astype(np.float64) ** 2 <= best[rows]]
        if not len(rows):
            break
        tried = np.sort(order[rows, first : first + _ENTRIES_AT_ONCE], axis=1)
        squares = _squares(parts[rows, None], entries[tried])
        at = squares.argmin(1)
        found, own = squares[np.arange(len(rows)), at], tried[np.arange(len(rows)), at]
        better = (found < best[rows]) | ((found == best[rows]) & (own < index[rows]))
        best[rows[better]], index[rows[better]] = found[better], own[better]
    return index, best


def _parts(batch: pa.RecordBatch, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Parts and pivot distances of a stored batch: by row, part and component or pivot."""
    rows = batch.num_rows
    values = np.frombuffer(b"".join(batch["whole"].to_pylist()), dtype=np.int32).reshape(rows, number, -1)
    distances = np.frombuffer(b"".join(batch["distances"].to_pylist()), dtype=np.float32).reshape(rows, number, -1)
    return values.astype(np.int64), distances


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _AT_ONCE):
            yield batch.slice(start, _AT_ONCE)


def _store(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Write vectors in whole numbers with their parts' distances to the pivots."""
    number = len(pivots)
    kept = [c for c in vectors.columns if c != "whole"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            values = batch["whole"].flatten().to_numpy().reshape(batch.num_rows, number, -1)
            found = np.stack([pivot_distances(values[:, p].astype(np.int64), pivots[p]) for p in range(number)], 1)
            columns = [pa.array([row.tobytes() for row in array], pa.binary()) for array in (values.astype(np.int32), found)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], [*kept, "whole", "distances"])

    schema = vectors.select(*kept, F.lit(b"").alias("whole"), F.lit(b"").alias("distances")).schema
    written = run_dir(vectors.sparkSession, "vector-codes")
    vectors.select(*kept, "whole").mapInArrow(measure, schema).write.parquet(written)
    return vectors.sparkSession.read.parquet(written)


def _averages(stored: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry the average of its parts, rounded down."""
    number, entries, size = codebooks.shape
    shared = stored.sparkSession.sparkContext.broadcast((codebooks, pivots))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, pivots = shared.value
        sums = np.zeros((number, entries, size + 1), dtype=np.int64)
        for batch in _pieces(batches):
            parts, distances = _parts(batch, number)
            for p in range(number):
                index, _ = nearest_entries(parts[:, p], distances[:, p], codebooks[p], pivots[p])
                np.add.at(sums[p], index, np.column_stack([parts[:, p], np.ones(len(index), dtype=np.int64)]))
        used = np.flatnonzero(sums[:, :, -1])
        columns = [pa.array(used), *map(pa.array, sums.reshape(-1, size + 1)[used].T)]
        yield pa.RecordBatch.from_arrays(columns, names)

    names = ["entry", *(f"sum_{i}" for i in range(size)), "many"]
    added = stored.select("whole", "distances").mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
    found = added.groupBy("entry").agg(*(F.sum(n).alias(n) for n in names[1:])).toArrow()
    shared.destroy()
    entry, *sums, many = (c.to_numpy() for c in found.select(names).columns)
    result = codebooks.copy().reshape(-1, size)
    result[entry] = np.stack(sums, 1) // many[:, None]
    return result.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame, id: str, vector: str, parts: int = 4, entries: int = 256, scale: int = 1024, rounds: int = 4, pivots: int = PIVOTS
) -> tuple[DataFrame, np.ndarray]:
    """Codes for all usable vectors, and the codebooks by part, entry and component.

    Components become whole numbers, ``floor(scale * x)``. Codebooks start as the parts
    of the vectors with the least ids; each of ``rounds`` rounds assigns every part to its
    nearest entry and replaces entries by their parts' average, rounded down; entries
    without parts stay. Returns the columns of ``vectors`` but for the vector, then
    code (a byte per part) and error (squared distances, summed over the parts);
    columns of these names are replaced.

    Vectors that are null or hold null or non-finite components have no code and no row.
    Neither have those whose length differs from that of the least id's vector; it must
    be a multiple of ``parts``. Whole numbers are limited to 2^27 either way. Rows with the
    same id are coded each by itself. Without usable vectors there are no codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code is a byte per part: entries must be 1 to 256")
    whole = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int")
    kept = [c for c in vectors.columns if c not in (vector, "code", "error", "whole", "distances")]
    usable = vectors.where(is_finite(F.col(vector))).select(*kept, F.transform(vector, whole).alias("whole"))
    first = usable.orderBy(F.asc_nulls_last(id), "whole").select("whole").limit(1).collect()
    size = len(first[0]["whole"]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("whole") == size)
    least = usable.orderBy(F.asc_nulls_last(id), "whole").select("whole").limit(entries).collect()
    codebooks = np.array([r["whole"] for r in least], dtype=np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    fixed = np.stack([choose_pivots(own, pivots) for own in codebooks]) if least else codebooks
    stored = _store(usable, fixed)
    for _ in range(rounds if least else 0):
        codebooks = _averages(stored, codebooks, fixed)
    shared = vectors.sparkSession.sparkContext.broadcast((codebooks, fixed))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, pivots = shared.value
        for batch in _pieces(batches):
            own, distances = _parts(batch, parts)
            found = [nearest_entries(own[:, p], distances[:, p], codebooks[p], pivots[p]) for p in range(parts)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            columns = [pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(sum(error for _, error in found))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], [*kept, "code", "error"])

    schema = stored.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return stored.mapInArrow(encode, schema), codebooks
