"""Exact search for the highest inner products in a tree of metric pages.

A page holds vectors near a routing vector, each with its distance to it, and
the page's covering radius. Every query first visits the page whose vectors can be
nearest; then each page is compared with all queries that still need it at once. By
the triangle inequality a query leaves a page out if even its nearest vectors can be
too far, and a vector goes if its stored distance shows that no query needs it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.vector_blocks import is_finite, search_blocks

PAGE_SIZE = 64


def highest_products(vectors: DataFrame, id: str, vector: str, every: int, highest: int = 5, scale: int = 256) -> DataFrame:
    """The ``highest`` integer inner products for each row whose id is divisible by ``every``.

    Components x count as floor(``scale`` * x), x as double; products must fit a
    long. Vectors that are null or hold null or non-finite components take no
    part. For the result see ``search_blocks``.
    """
    usable = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & is_finite(F.col("vector"))
    )
    whole = usable.select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))

    def search(matrix, ids, queries, query_ids, blocks):
        return _Search(_Pages(matrix), queries, ids, query_ids, highest).run()

    return search_blocks(whole, F.col("id") % every == 0, search, highest, "long")


class _Pages:
    """The pages over one block of integer vectors.

    With one more component that gives all vectors the same length, the higher
    an inner product with a query, the smaller the distance to it.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        exact = vectors.astype(float)
        squares = (exact**2).sum(1)
        self.square = squares.max()
        points = np.column_stack([exact, np.sqrt(np.maximum(0, self.square - squares))])
        routing = np.random.default_rng(3).permutation(len(points))[: -(-len(points) // PAGE_SIZE)]
        self.routing = exact[routing]
        between = np.sqrt(np.maximum(0, 2 * self.square - 2 * points @ points[routing].T))
        page = between.argmin(1)
        to_parent = between[np.arange(len(points)), page]
        order = np.lexsort((to_parent, page))
        bounds = np.searchsorted(page[order], np.arange(len(routing) + 1))
        self.rows = [order[a:b] for a, b in zip(bounds, bounds[1:])]
        self.to_parent = [to_parent[rows] for rows in self.rows]
        self.radius = np.array([d.max(initial=0) for d in self.to_parent])


class _Search:
    """The best vectors so far of several queries, and how far away a better one can be.

    ``ids`` are those of the vectors in ascending order, so ties go to the smaller row.
    """

    def __init__(self, pages: _Pages, queries: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, number: int):
        exact = queries.astype(float)
        squares = (exact**2).sum(1)
        # No sum of products passes the product of the lengths: below 2^52, doubles hold all of them exactly.
        whole = np.sqrt(pages.square * squares.max()) < 2**52
        self.vectors, self.queries = (pages.vectors.astype(float), exact) if whole else (pages.vectors, queries)
        self.none = -np.inf if whole else np.iinfo(np.int64).min + 1
        self.pages, self.ids, self.query_ids = pages, ids, query_ids
        self.square = squares + pages.square
        self.slack = 1e-6 * self.square**0.5 + 1e-9  # rounding of distances never hides a vector
        self.distance = np.sqrt(np.maximum(0, self.square[:, None] - 2 * exact @ pages.routing.T))
        self.rows = np.full((len(queries), number), -1)
        self.scores = np.full((len(queries), number), self.none, dtype=self.vectors.dtype)
        self.reach = np.full(len(queries), np.inf)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nearest = np.maximum(0, self.distance - self.pages.radius)
        first = nearest.argmin(1)
        for page in np.unique(first):
            self.visit(page, np.flatnonzero(first == page))
        for page in np.argsort(nearest.min(0)):
            needed = (first != page) & (nearest[:, page] <= self.reach + self.slack)
            if needed.any():
                self.visit(page, np.flatnonzero(needed))
        found, place = np.nonzero(self.scores > self.none)
        return found, self.rows[found, place], self.scores[found, place].astype(np.int64)

    def visit(self, page: int, queries: np.ndarray) -> None:
        """Compare the vectors of a page with ``queries`` (their indexes)."""
        apart = np.abs(self.pages.to_parent[page] - self.distance[queries, page][:, None])
        rows = self.pages.rows[page][(apart <= (self.reach + self.slack)[queries, None]).any(0)]
        scores = self.queries[queries] @ self.vectors[rows].T
        scores[self.ids[rows] == self.query_ids[queries, None]] = self.none
        better = (scores >= self.scores[queries, -1:]).any(1)
        queries, scores = queries[better], scores[better]
        scores = np.concatenate([self.scores[queries], scores], 1)
        rows = np.concatenate([self.rows[queries], np.broadcast_to(rows, (len(queries), len(rows)))], 1)
        best = np.lexsort((rows, -scores), axis=1)[:, : self.rows.shape[1]]
        self.rows[queries] = np.take_along_axis(rows, best, 1)
        self.scores[queries] = np.take_along_axis(scores, best, 1)
        last = self.scores[queries, -1]
        reach = np.sqrt(np.maximum(0, self.square[queries] - 2 * last.astype(float)))
        self.reach[queries] = np.where(last > self.none, reach, np.inf)
