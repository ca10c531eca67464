"""Grading documents by ordinal regression on rated ones.

A document's score is a sum of weights of its hashed words and word endings,
shared by all grades; ordered thresholds on the score separate the grades. The
model gives the expected grade and the probability of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import hashed_words

#: Hash space of the features, and so the bound on the weights that are broadcast.
FEATURES = 1 << 18
#: Rated documents that the model is fitted on at most, chosen by the hash of their ids.
SAMPLE = 20_000
TOXIC, POOR, GOOD = 0, 1, 2


class GradeModel(NamedTuple):
    """Weights by feature and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, scores: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def grade(quality: Column, toxic: Column) -> Column:
    """Toxic documents are graded 0, other poor ones 1 and good ones 2; unrated ones null."""
    return F.when(toxic == 1, TOXIC).when(quality == 0, POOR).when(quality == 1, GOOD)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text: words, word endings, and how repetitive it is."""
    half = np.uint64(FEATURES // 2 - 1)
    for words in hashed_words(texts):
        for start, end in zip(words.bounds, words.bounds[1:]):
            own = np.unique(words.hashes[start:end])
            variety = int(10 * len(own) / max(1, end - start) ** 0.9)
            endings = np.unique(words.endings[start:end]) & half | (half + np.uint64(1))
            yield np.unique(np.concatenate([own & half, endings, [FEATURES - 1 - min(variety, 15)]]).astype(np.int32))


def _telling(rows: list[np.ndarray], grades: np.ndarray, least_documents: int, least_deviation: float) -> np.ndarray:
    """Features whose documents have some grade more or less often than chance would bring about.

    ``least_deviation`` is in standard errors of the grade's share among as many documents.
    """
    seen = np.zeros((int(grades.max()) + 1, FEATURES))
    for row, grade in zip(rows, grades):
        seen[grade, row] += 1  # a row has each feature once
    documents = seen.sum(0)
    share = np.bincount(grades)[:, None] / len(grades)
    deviation = np.abs(seen - documents * share) >= least_deviation * np.sqrt(np.maximum(documents, 1) * share * (1 - share))
    return np.flatnonzero((documents >= least_documents) & (deviation & (share > 0)).any(0))


def fit_grades(
    rows: list[np.ndarray], grades: np.ndarray, steps: int = 3000, least_documents: int = 5, least_deviation: float = 6.0
) -> GradeModel:
    """Fit by ``steps`` stochastic gradient steps of decreasing size per weight.

    Only features that tell grades apart get a weight: those of at least
    ``least_documents`` documents and ``least_deviation`` (see ``_telling``). Of
    the many others, some would fit the rated documents by chance.
    """
    rng = np.random.default_rng(11)
    telling = _telling(rows, grades, least_documents, least_deviation)
    place = np.full(FEATURES, -1, dtype=np.int32)
    place[telling] = np.arange(len(telling))
    rows = [own[own >= 0] for own in (place[r] for r in rows)]
    weights, scales = np.zeros(len(telling)), np.full(len(telling), 1e-2)
    levels = int(grades.max())
    reached = np.clip([(grades > k).mean() for k in range(levels)], 1e-4, 1 - 1e-4)
    thresholds = np.log1p(-reached) - np.log(reached)
    threshold_scales = np.full(levels, 1e-2)
    batches: list[np.ndarray] = []
    for _ in range(steps):
        if not batches:
            batches = np.array_split(rng.permutation(len(rows)), -(-len(rows) // 256))
        batch = batches.pop()
        sizes = np.array([len(rows[i]) for i in batch])
        index = np.concatenate([rows[i] for i in batch])
        owner = np.repeat(np.arange(len(batch)), sizes)
        scores = np.bincount(owner, weights[index], len(batch))
        # The probability of a grade is the difference of two logistic curves of the score.
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        curve = lambda edge: 1 / (1 + np.exp(np.clip(scores - edge, -50, 50)))
        above, below = curve(edges[grades[batch] + 1]), curve(edges[grades[batch]])
        density = np.maximum(above - below, 1e-9)
        up, down = above * (1 - above) / density, below * (1 - below) / density
        slope = np.bincount(index, (up - down)[owner], len(weights)) / len(batch) + 1e-5 * weights
        scales += slope**2
        weights -= 0.1 * slope / np.sqrt(scales)
        slope = np.bincount(grades[batch], -up, levels + 1)[:levels] + np.bincount(grades[batch], down, levels + 1)[1:]
        threshold_scales += (slope / len(batch)) ** 2
        thresholds = np.maximum.accumulate(thresholds - 0.1 * slope / len(batch) / np.sqrt(threshold_scales))
    every = np.zeros(FEATURES, dtype=np.float32)
    every[telling] = weights
    return GradeModel(every, thresholds)


def train_grades(documents: DataFrame, rated: DataFrame, sample: int = SAMPLE) -> GradeModel | None:
    """Fit a model on at most ``sample`` of the documents that ``rated`` (doc_id, grade) grades.

    Returns None if there are no two grades among them.
    """
    rated = rated.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull())
    chosen = rated.orderBy(F.xxhash64("doc_id"), "grade").limit(sample)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes() for row in features(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(found, pa.binary())], ["grade", "features"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("grade").cast("int"))), "doc_id")
    found = texts.select("text", "grade").mapInArrow(sparse, "grade int, features binary").toArrow()
    found = found.sort_by([("grade", "ascending"), ("features", "ascending")]).combine_chunks()  # whatever order they came in
    grades = found["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return None
    # Each row is a view of the column's buffer: the sample is held once, not as Python objects.
    rows = [np.frombuffer(row.as_buffer(), dtype=np.int32) for chunk in found["features"].chunks for row in chunk]
    return fit_grades(rows, grades)


def grade_documents(documents: DataFrame, model: GradeModel | None, wanted: int = GOOD, chance: float = 0.5) -> DataFrame:
    """Add expected_grade, tail_probability and selected to documents with a text.

    tail_probability is the chance that the grade is at least ``wanted``; a
    document is selected if it reaches ``chance``. Without a model both are null
    and all are selected. A null text counts as empty. Columns of these names
    are replaced.
    """
    documents = documents.drop("expected_grade", "tail_probability", "selected")
    if model is None:
        unknown = F.lit(None).cast("double")
        return documents.withColumns({"expected_grade": unknown, "tail_probability": unknown, "selected": F.lit(True)})
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    columns = documents.columns
    names = [*columns, "expected_grade", "tail_probability", "selected"]

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = GradeModel(*shared.value)
        for batch in batches:
            text = batch.column(columns.index("text"))
            scores = np.array([model.weights[row].sum() for row in features(text)], dtype=float)
            reaches = model.reaches(scores)
            tail = reaches[:, min(wanted, reaches.shape[1]) - 1]
            more = [pa.array(reaches.sum(1)), pa.array(tail), pa.array(tail >= chance)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names)

    schema = documents.withColumns(
        {"expected_grade": F.lit(0.0), "tail_probability": F.lit(0.0), "selected": F.lit(True)}
    ).schema
    return documents.mapInArrow(graded, schema)
