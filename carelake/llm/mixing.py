"""Mixing sources to target weights along a training curriculum.

Each source has a weight for every phase of the training run. Its weights,
integrated over the run, give its demand for words up to any point in time. A
source's documents are laid end to end in a fixed random order, again from the
start when the demand is larger than the source; inverting the demand curve then
turns each document's place in that line into the time at which it is trained on.
Sorted by that time, documents of all sources come in the wanted mixture.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.running_totals import add_order, total_before
from carelake.llm.text import WORD

#: Relative weight of a source in four equal phases: the three kinds have the same mean.
STEADY, RISING, FALLING = (1.0, 1.0, 1.0, 1.0), (0.4, 0.8, 1.2, 1.6), (1.6, 1.2, 0.8, 0.4)


class Share(NamedTuple):
    """A source's part in a mix: its mean weight and its relative weight by phase."""

    weight: float
    phases: Sequence[float] = STEADY


def cycled_shares(sources: Sequence[str | None]) -> list[Share]:
    """Weights 3, 1, 2 in turn; heavy sources come late, light ones early."""
    kinds = (Share(3, RISING), Share(1, FALLING), Share(2, STEADY))
    return [kinds[i % 3] for i in range(len(sources))]


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, least: float, most: float) -> list[float]:
    """Share ``total`` words by weight, between ``least`` and ``most`` times each size.

    What a bound takes from or adds to a source is shared anew by weight among
    the others.
    """
    total = min(max(total, least * sum(sizes)), most * sum(sizes))
    low, high = 0.0, max([(most * s) / w for s, w in zip(sizes, weights, strict=True)], default=0.0)
    bounded = lambda x: [min(max(x * w, least * s), most * s) for s, w in zip(sizes, weights, strict=True)]
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(bounded(middle)) < total else (low, middle)
    return bounded(high)


def mix_sources(
    documents: DataFrame,
    shares: Callable[[Sequence[str | None]], Sequence[Share]] = cycled_shares,
    total: float = 1.5,
    least: float = 0.0,
    most: float = 2.0,
    seed: int = 0,
    by_use: bool = False,
) -> DataFrame:
    """Mix ``total`` times all words; one row per document, sorted by its first use in training.

    Unused documents come last. With ``by_use`` there is a row per use instead, as of
    ``in_training_order``.

    ``documents`` has doc_id, text and source; ``shares`` gets the sources by
    code point, null last, and gives each its part. A source's target is between
    ``least`` and ``most`` times its size.

    Adds size (words of the text; none in a null one), source_size, target (its
    source's), taken (words the mix takes of it, repeats counted) and positions
    (times of its uses between 0 and 1, an empty list if unused); columns of
    these names are replaced. A source misses its target by half a document at
    most. Documents without words are used once if their place in line is.
    The same rows give the same mix. Only one row per source reaches the
    driver, which holds a share for each source anyway.
    """
    added = ["size", "source_size", "target", "taken", "positions"]
    documents = documents.drop(*added).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    found = documents.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    parts = shares([r["source"] for r in found])
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, [p.weight for p in parts], total * sum(sizes), least, most)
    table = documents.sparkSession.createDataFrame(
        [(r["source"], r["size"], t, _demand(p.phases)) for r, t, p in zip(found, wanted, parts, strict=True)],
        "_source string, source_size long, target double, _demand array<double>",
    )
    placed = total_before(add_order(documents, ["doc_id", "size"], seed), "source", F.col("size"))
    placed = placed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source")))
    place = lambda use: F.col("_before") + use * F.col("source_size")
    uses = F.filter(
        F.sequence(F.lit(0), F.lit(max(0, math.ceil(most) - 1))),
        lambda use: (place(use) + F.col("size") / 2 <= F.col("target")) & ((use == 0) | (F.col("size") > 0)),
    )
    mixed = (
        placed.withColumn("_uses", uses)
        .withColumn("taken", F.size("_uses") * F.col("size"))
        .withColumn("positions", F.transform("_uses", lambda use: _time(place(use))))
        .drop("_before", "_source", "_demand", "_uses")
    )
    if by_use:
        return in_training_order(mixed.drop("_order"))
    # The second key spreads the unused documents, which have no time, over many tasks.
    order = [F.get("positions", F.lit(0)).asc_nulls_last(), F.col("_order").asc()]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_order")


def _demand(phases: Sequence[float]) -> list[float]:
    """The part of a source's words that is used up at each phase boundary."""
    return [sum(phases[:i]) / sum(phases) for i in range(len(phases) + 1)]


def _time(place):
    """When the demand for a source reaches ``place``: the inverse of its demand curve."""
    part = F.least(F.coalesce(place / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    phases = F.size("_demand") - 1
    phase = F.greatest(F.size(F.filter("_demand", lambda d: d <= part)), F.lit(1))
    phase = F.least(phase, phases)
    start, end = F.element_at("_demand", phase), F.element_at("_demand", phase + 1)
    return (phase - 1 + (part - start) / (end - start)) / phases


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per use of a document, sorted by its time in training."""
    uses = mixed.withColumn("position", F.explode("positions")).drop("positions")
    return uses.repartitionByRange("position").sortWithinPartitions("position")
