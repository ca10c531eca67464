"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of bits, one per random hyperplane,
and keeps the strings sorted, so that all vectors sharing a prefix with a query
are one run of the array. A search descends to the longest prefix that any tree
shares with the query and then ascends in all trees together, one bit at a time,
gathering the runs' vectors, until near vectors are unlikely to be missing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.vector_blocks import best_rows, is_finite, search_blocks

TREES = 32
BITS = 32
#: Runs of prefixes up to this length are long and shared by many queries, so each is laid out once.
SHARED_LEVELS = 6


def _hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One integer per tree and vector whose leading bits are the vector's sides."""
    sides = (vectors @ planes > 0).reshape(len(vectors), -1, BITS)
    return (sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def nearest_neighbours(
    vectors: DataFrame, id: str, vector: str, every: int, nearest: int = 20, recall: float = 0.95, trees: int = TREES
) -> DataFrame:
    """The ``nearest`` rows by inner product for each row whose id is divisible by ``every``.

    A search ends at the level where a vector as near as the last one wanted
    shares a prefix in some tree with probability ``recall``: on clustered
    vectors that is soon, on evenly spread ones it may take most of a block.
    Vectors that are null, zero, or hold null or non-finite components take no
    part. For the result see ``search_blocks``; scores are double precision.
    """
    usable = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & is_finite(F.col("vector"))
    )
    usable = usable.where(F.exists("vector", lambda x: x != 0))

    def search(matrix, ids, queries, query_ids, blocks):
        # One more component gives all vectors the same length: then the nearest by angle
        # is the nearest by inner product.
        squares = (matrix**2).sum(1)
        longest = squares.max()
        planes = np.random.default_rng(7).standard_normal((matrix.shape[1] + 1, trees * BITS))
        strings = _hash_strings(np.column_stack([matrix, np.sqrt(np.maximum(0, longest - squares))]), planes)
        wanted = _hash_strings(np.column_stack([queries, np.zeros(len(queries))]), planes)
        order = np.argsort(strings, axis=1, kind="stable")
        strings = np.take_along_axis(strings, order, 1)
        lengths = np.sqrt((queries**2).sum(1) * longest)
        here = -(-nearest // blocks) + 2  # of the nearest in all blocks, about so many are in this one
        runs = _runs(strings, wanted)
        shared = [_members(strings, order, level) for level in range(SHARED_LEVELS + 1)]
        trees_of = np.arange(trees)
        # Runs hold those of longer prefixes, so a search starts where its runs can hold enough vectors.
        lengths_of_runs = (runs[:, :, :, 1] - runs[:, :, :, 0]).sum(1)
        found = []
        for q in range(len(queries)):
            level = int(np.flatnonzero(lengths_of_runs[:, q] >= min(here, len(ids)))[-1])
            seen = np.zeros(len(ids), dtype=bool)
            scores = np.full(len(ids), -np.inf)
            products = None
            while True:
                if level <= SHARED_LEVELS:
                    fresh = shared[level][trees_of, wanted[:, q] >> (BITS - level)].any(0)
                else:
                    fresh = np.zeros(len(ids), dtype=bool)
                    for tree, (first, last) in enumerate(runs[level, :, q]):
                        fresh[order[tree, first:last]] = True
                fresh &= ~seen
                fresh[ids == query_ids[q]] = False
                rows = np.flatnonzero(fresh)
                if products is None and 8 * len(rows) > len(ids):
                    products = matrix @ queries[q]  # cheaper than picking so many rows out of the matrix
                scores[rows] = matrix[rows] @ queries[q] if products is None else products[rows]
                seen |= fresh
                if level == 0:
                    break
                many = int(np.count_nonzero(seen))
                if many >= here:
                    last_wanted = np.partition(scores, len(scores) - here)[len(scores) - here]
                    same_side = 1 - np.arccos(np.clip(last_wanted / lengths[q], -1, 1)) / np.pi
                    enough = np.flatnonzero(1 - (1 - same_side ** np.arange(BITS + 1)) ** trees >= recall)[-1]
                    if enough >= level:
                        break
                    level = int(enough)
                else:
                    level -= 1
            rows = np.flatnonzero(seen)
            rows = rows[best_rows(scores[rows], ids[rows], nearest)]
            found.append((np.full(len(rows), q), rows, scores[rows]))
        return tuple(map(np.concatenate, zip(*found)))

    return search_blocks(usable, F.col("id") % every == 0, search, nearest, "double")


def _members(strings: np.ndarray, order: np.ndarray, level: int) -> np.ndarray:
    """Whether each vector is in the run of each prefix of ``level`` bits, by tree and prefix."""
    members = np.zeros((len(strings), 1 << level, strings.shape[1]), dtype=bool)
    members[np.arange(len(strings))[:, None], strings >> (BITS - level), order] = True
    return members


def _runs(strings: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First and last place of the run sharing each prefix, by level, tree and query."""
    runs = np.zeros((BITS + 1, *wanted.shape, 2), dtype=np.int32)
    for level in range(BITS + 1):
        low = wanted >> (BITS - level) << (BITS - level)
        for tree in range(len(strings)):
            runs[level, tree, :, 0] = np.searchsorted(strings[tree], low[tree])
            runs[level, tree, :, 1] = np.searchsorted(strings[tree], low[tree] + (1 << (BITS - level)))
    return runs
