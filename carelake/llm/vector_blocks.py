"""Searching a table of vectors for the partners of some of its rows, block by block.

Vectors are dealt into blocks of bounded size, queries likewise. Each pair of a
vector block and a query block is one group: an index is built over the
vectors and searched for the queries. The best partners of all blocks are then
ranked per query. No group grows with the table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 4096

#: Searches a block: (vectors, their ids, queries, their ids, number of blocks) to rows of
#: (query's index, vector's index, score).
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def is_finite(vector: Column) -> Column:
    """The vector is there and all its components are finite numbers."""
    number = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, number) & (F.size(vector) > 0), F.lit(False))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block by id, one row for each id; shorter vectors end in zeros."""
    ids, rows = np.unique(table["id"].to_numpy(), return_index=True)
    vectors = table["vector"].combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype=values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return ids, matrix[rows]


def search_blocks(vectors: DataFrame, queries: Column, search: Search, nearest: int, score: str) -> DataFrame:
    """The ``nearest`` best partners that ``search`` finds for each row where ``queries`` holds.

    ``vectors`` has id (unique; of repeated rows one counts) and vector. Returns
    query_id, rank (from 1), vec_id and score of SQL type ``score``, higher first,
    ties to the smaller vec_id.
    """
    counted = vectors.agg(F.count("*").alias("vectors"), F.count_if(queries).alias("queries")).first()
    blocks = max(1, -(-counted["vectors"] // VECTORS_PER_BLOCK))
    query_blocks = max(1, -(-counted["queries"] // QUERIES_PER_BLOCK))
    dealt = lambda number: F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    left = vectors.select(dealt(blocks).alias("block"), every(query_blocks).alias("query_block"), "id", "vector")
    right = vectors.where(queries).select(
        every(blocks).alias("block"), dealt(query_blocks).alias("query_block"), "id", "vector"
    )

    def found(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        rows = [np.zeros(0, dtype=int)] * 3
        ids = query_ids = np.zeros(0, dtype=np.int64)
        if vectors.num_rows and queries.num_rows:
            (ids, matrix), (query_ids, wanted) = _matrix(vectors), _matrix(queries)
            width = max(matrix.shape[1], wanted.shape[1])
            widen = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
            rows = search(widen(matrix), ids, widen(wanted), query_ids, blocks)
        value = pa.float64() if score == "double" else pa.int64()
        columns = [pa.array(query_ids[rows[0]], pa.int64()), pa.array(ids[rows[1]], pa.int64()), pa.array(rows[2], value)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    partners = (
        left.groupBy("block", "query_block")
        .cogroup(right.groupBy("block", "query_block"))
        .applyInArrow(found, f"query_id long, vec_id long, score {score}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partners.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_rows(scores: np.ndarray, ids: np.ndarray, number: int) -> np.ndarray:
    """Indexes of the ``number`` highest scores, ties to the smaller id."""
    if len(scores) > number:
        least = np.partition(scores, len(scores) - number)[len(scores) - number]
        rows = np.flatnonzero(scores >= least)
    else:
        rows = np.arange(len(scores))
    return rows[np.lexsort((ids[rows], -scores[rows]))[:number]]
