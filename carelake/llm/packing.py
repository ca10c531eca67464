"""Packing tokenised documents into training sequences of fixed length.

How many pieces there are of each length is all a packing needs to know, so the
plan is made from that histogram, whatever the size of the corpus: non-negative
least squares fits repeat counts of all patterns of up to three lengths that
fill a sequence exactly; the counts are rounded; and lengths left over are
packed best-fit, longest first. The n-th piece of a length then takes the n-th
place that the plan has for that length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.running_totals import add_order, total_before
from carelake.llm.vocabularies import ByteVocabulary
from carelake.session import shared_dir

END_ID = 2
#: Parts of the training that are packed each by itself if its order is to be kept.
PARTS = 8


def tokenize(documents: DataFrame, tokenizers: str, capacity: int = 1024, keep: Sequence[str] = ()) -> DataFrame:
    """Token ids of each text and an end id, cut into pieces of at most ``capacity``.

    Only longer documents are cut, into full pieces; the first may be shorter.
    Returns doc_id, piece (from 0), start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit) and the document's columns in ``keep``. A
    null text is empty: one end id. Texts of any length are encoded whole.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteVocabulary(tokenizers)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                yield pieces(vocabulary, batch.slice(first, 500))

    def pieces(vocabulary: ByteVocabulary, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows: list[tuple] = []
        sources: list[int] = []
        for row, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"].to_pylist(), strict=True)):
            ids = np.append(vocabulary.encode(text or ""), END_ID).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            rows += [(doc_id.as_py(), n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            sources += [row] * (len(cuts) - 1)
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        kept = [batch[name].take(pa.array(sources, pa.int64())) for name in keep]
        return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types)), *kept], [*names, *keep])

    names = ["doc_id", "piece", "start", "length", "ids"]
    schema = StructType.fromDDL("doc_id long, piece int, start long, length long, ids binary")
    schema = StructType([*schema.fields, *documents.select(*keep).schema.fields])
    return documents.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(encode, schema)


def fitted_patterns(counts: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of two or three lengths that fill a sequence, and their repeat counts.

    ``counts[n]`` is the number of pieces of length n; its last index is the
    capacity. Solves non-negative least squares by accelerated projected
    gradient steps; a pattern is three lengths, 0 for none, so the matrix is
    never built.
    """
    capacity = len(counts) - 1
    a, b = np.meshgrid(np.arange(capacity), np.arange(capacity), indexing="ij")
    c = capacity - a - b
    patterns = np.stack([a, b, c], -1)[(a <= b) & (b <= c)]
    patterns = patterns[((counts[patterns] > 0) | (patterns == 0)).all(1) & (patterns[:, 1] > 0)]
    if not len(patterns):
        return patterns, np.zeros(0)
    wanted = counts / counts.max()
    wanted[0] = 0
    used = lambda x: sum(np.bincount(p, x, capacity + 1) for p in patterns.T)
    slope = lambda r: sum(np.where(p > 0, r[p], 0) for p in patterns.T)
    size = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        size = slope(used(size))
        norm = np.linalg.norm(size)
        size /= norm
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        next_x = np.maximum(0, ahead - slope(used(ahead) - wanted) / norm)
        next_momentum = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = next_x + (momentum - 1) / next_momentum * (next_x - x)
        x, momentum = next_x, next_momentum
    return patterns, x * counts.max()


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences to fill with each.

    ``counts`` is as for ``fitted_patterns``. Every piece has its place.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64)
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns, repeats = fitted_patterns(np.append(left[:-1], 0).astype(float)) if left.any() else ([], [])
    whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    for i in np.flatnonzero(whole):
        lengths = [int(n) for n in patterns[i] if n]
        fits = min(int(whole[i]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if fits:
            for n in lengths:
                left[n] -= fits
            plan.append((tuple(lengths), fits))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the remaining lengths, longest first, each where it leaves least room.

    Works on groups of equally filled sequences, not on single pieces.
    """
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1]:
        length, rest = int(length), int(left[length])
        while rest:
            room = next((r for r in range(length, capacity) if groups.get(r)), None)
            if room is None:
                each = min(capacity // length, rest)
                groups[capacity - each * length].append(((length,) * each, rest // each))
                rest %= each
                continue
            filled, many = groups[room].pop()
            taken = min(many, rest)
            groups[room - length].append(((*filled, length), taken))
            if many > taken:
                groups[room].append((filled, many - taken))
            rest -= taken
    return [group for same_room in groups.values() for group in same_room]


def _spread(plan: list[tuple[tuple[int, ...], int]], slices: int = 64) -> list[tuple[tuple[int, ...], int]]:
    """The same plan in slices that each have an even part of every pattern's sequences."""
    many = np.array([n for _, n in plan], dtype=np.int64)
    # Rare patterns start at different places, so that they do not all fall into one slice.
    start = np.arange(len(plan)) * 0.6180339887498949 % 1
    bounds = [np.floor(many * (i / slices) + start).astype(np.int64) for i in range(slices)] + [many + np.floor(start).astype(np.int64)]
    return [(plan[i][0], int(n[i])) for n in np.diff(bounds, axis=0) for i in np.flatnonzero(n)]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length: rank of the first piece, first sequence and offset of each run of places."""
    places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    next_rank: dict[int, int] = defaultdict(int)
    sequence = 0
    for lengths, many in plan:
        offset = 0
        for length in lengths:
            places[length].append((next_rank[length], sequence, offset))
            next_rank[length] += many
            offset += length
        sequence += many
    return {length: np.array(runs, dtype=np.int64) for length, runs in places.items()}


def _time_order(position: Column, *ties: str) -> Column:
    """An order key as of ``add_order`` from a time between 0 and 1; equal times by a hash of ``ties``."""
    time = F.least(F.floor(position * 2**40), F.lit(2**40 - 1)).cast("long")
    return F.shiftleft(time, 23) + F.shiftrightunsigned(F.xxhash64(*ties), 41)


def _number_by_time(placed: DataFrame, position: str) -> DataFrame:
    """Number the sequences anew by the mean time of their tokens."""
    mean = F.sum(F.col(position) * F.col("length")) / F.sum("length")
    times = placed.groupBy("sequence_id").agg(mean.alias("_time")).withColumn("_all", F.lit(0))
    times = times.withColumn("_order", _time_order(F.col("_time"), "sequence_id"))
    numbers = total_before(times, "_all", F.lit(1), into="_number").select("sequence_id", "_number")
    columns = [F.col("_number").alias(c) if c == "sequence_id" else F.col(c) for c in placed.columns]
    return placed.join(numbers, "sequence_id").select(columns)


def pack(pieces: DataFrame, capacity: int = 1024, seed: int = 0, position: str | None = None) -> DataFrame:
    """Give every piece a sequence_id and an offset in it, gapless from 0.

    With ``position``, a column of times in training between 0 and 1, only pieces of
    the same eighth of the training share a sequence, mostly of about the same time,
    and sequences are numbered by time.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``) and any other
    columns; columns named sequence_id or offset are replaced. The pieces are
    written once to the shared folder, as they are counted before they are
    placed. The broadcast plan has a few places per pattern of lengths, a
    number bounded by the capacity.
    """
    shared_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    part = F.least(F.floor(F.col(position) * PARTS), F.lit(PARTS - 1)) if position else F.lit(0)
    kind = (part * (capacity + 1) + F.col("length")).cast("long")
    counts = np.zeros((PARTS, capacity + 1))
    for row in pieces.groupBy(kind.alias("kind")).count().collect():
        counts.flat[row["kind"]] = row["count"]
    found: dict[int, np.ndarray] = {}
    sequences = 0
    for number, own in enumerate(counts):
        plan = plan_sequences(own) if own.any() else []
        for length, runs in _places(_spread(plan) if position else plan).items():
            found[number * (capacity + 1) + length] = runs + [0, sequences, 0]
        sequences += sum(many for _, many in plan)
    places = pieces.sparkSession.sparkContext.broadcast(found)
    ordered = add_order(pieces, ["doc_id", "piece"], seed)
    if position:
        ordered = pieces.withColumn("_order", _time_order(F.col(position), "doc_id", "piece"))
    ranked = total_before(ordered.withColumn("_kind", kind), "_kind", F.lit(1), into="_rank")

    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, ranks = batch["_kind"].to_numpy(), batch["_rank"].to_numpy()
            found = np.zeros((batch.num_rows, 2), dtype=np.int64)
            for own in np.unique(kinds):
                rows, runs = np.flatnonzero(kinds == own), places.value[int(own)]
                run = runs[np.searchsorted(runs[:, 0], ranks[rows], side="right") - 1]
                found[rows] = np.stack([run[:, 1] + ranks[rows] - run[:, 0], run[:, 2]], 1)
            kept = [batch[name] for name in columns]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found.T)], [*columns, "sequence_id", "offset"])

    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    placed = ranked.drop("_order").mapInArrow(place, schema)
    return _number_by_time(placed.checkpoint(), position) if position else placed
