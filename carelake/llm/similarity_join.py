"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

The join follows chosen paths. Every set has a MinHash signature, in which two
sets agree at a random place with the probability of their similarity. Sets are
split by their values at several chosen places, so that similar sets stay
together on at least one path. The members of a small bucket are all compared by
signature. Those of a large one are compared with one of them, the centre; unless
all are related to it, all but its close relatives are split again by further
places. So unlike sets part, and a large bucket of near copies is never paired out.

Sets that this links form families. Within a family, all pairs are compared
exactly, block by block, which gives every link and nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import hashed_words, mix64, shingles
from carelake.operators.components import compact_checkpoint, connected_components
from carelake.session import shared_dir

PLACES = 64
BLOCK = 128
_FACTORS = mix64(np.arange(PLACES, dtype=np.uint64), 5) | np.uint64(1)
#: Share of agreeing places from which a member may belong to the centre's family, and from
#: which all that is similar to it is in that family too.
RELATED, CLOSE = 0.45, 0.75
#: Members of a bucket that are all compared, and the share of agreeing places that links two.
SMALL, ALIKE = 128, 0.6
#: Sets for which there is one group of small buckets or small families.
SETS_PER_UNIT = 500


def _signature(found: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a set."""
    least = np.full(PLACES, 2**64 - 1, dtype=np.uint64)
    for first in range(0, len(found), 4096):
        np.minimum(least, (found[first : first + 4096, None] * _FACTORS).min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketch_documents(documents: DataFrame, size: int = 5) -> DataFrame:
    """doc_id, digest of the n-gram set and its signature, for documents with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, signatures = [], [], []
            for words in hashed_words(batch["text"]):
                for row, (start, end) in enumerate(zip(words.bounds, words.bounds[1:]), words.first):
                    if end > start:
                        found = shingles(words.hashes[start:end], size)
                        rows.append(row)
                        digests.append(np.array([mix64(found, 1).sum(), mix64(found, 2).sum()]).tobytes())
                        signatures.append(_signature(found))
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * PLACES
            values = np.concatenate(signatures) if rows else np.zeros(0, dtype=np.int32)
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, values)], names)

    names = ["doc_id", "digest", "signature"]
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(sketch, "doc_id long, digest binary, signature array<int>")


def _onward(places: Column) -> Column:
    """The paths that a set takes from ``path`` by its values at ``places`` places chosen for it."""
    at = lambda i: F.pmod(F.xxhash64("path", i), F.lit(PLACES)).cast("int")
    values = F.transform(F.sequence(F.lit(1), places), lambda i: F.xxhash64("path", i, F.get("signature", at(i))))
    return F.explode(F.array_distinct(values)).alias("path")


def related_sets(sets: DataFrame, units: int, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Links (a, b) that join all sets that may be similar, directly or through others.

    ``sets`` has set (a number) and signature. The first split is repeated for as
    many places as it takes for a similar pair to share one with probability
    ``recall``. Small buckets are dealt to ``units`` groups.
    """
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - similarity))
    paths = sets.withColumn("path", F.lit(0).cast("long")).select("set", _onward(F.lit(repeats)))
    shared = paths.groupBy("path").agg(F.count("*").alias("members")).where("members > 1")
    members = paths.join(shared, "path").join(sets.select("set", "signature"), "set").select("path", "set", "signature")
    links, small = [], []
    while True:
        centres = members.groupBy("path").agg(
            F.count("*").alias("members"), F.min(F.struct(F.xxhash64("path", "set"), "set", "signature")).alias("centre")
        )
        found = members.join(centres.where("members > 1"), "path")
        equal = F.zip_with("signature", "centre.signature", lambda x, y: (x == y).cast("int"))
        agreeing = F.aggregate(equal, F.lit(0), lambda total, x: total + x) / PLACES
        level = found.select("path", "set", "signature", "members", F.col("centre.set").alias("b"), agreeing.alias("agreeing"))
        level = compact_checkpoint(level)
        small.append(level.where(F.col("members") <= SMALL).select("path", "set", "signature"))
        large = level.where((F.col("members") > SMALL) & (F.col("set") != F.col("b")))
        links.append(large.where(F.col("agreeing") >= RELATED).select(F.col("set").alias("a"), "b"))
        strangers = large.where(F.col("agreeing") < RELATED).select("path").distinct()
        if strangers.isEmpty():
            break
        # Only strangers to the centre may miss a link, and so may what is similar to them.
        further = large.where(F.col("agreeing") < CLOSE).join(strangers, "path", "left_semi")
        places = F.when(F.col("agreeing") < RELATED, 2).otherwise(1)
        members = further.select("set", "signature", _onward(places))

    def compare(unit: pa.Table) -> pa.Table:
        path, ids = unit["path"].to_numpy(), unit["set"].to_numpy()
        values = unit["signature"].combine_chunks()
        values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
        signatures = values.flatten().to_numpy().reshape(len(ids), PLACES)
        order = np.argsort(path, kind="stable")
        found = [np.zeros((2, 0), dtype=np.int64)]
        for own in np.split(order, np.flatnonzero(np.diff(path[order])) + 1):
            agreeing = (signatures[own][:, None] == signatures[own]).mean(2)
            found.append(ids[own][np.stack(np.nonzero(np.tril(agreeing >= ALIKE, -1)))])
        return pa.table(list(map(pa.array, np.unique(np.concatenate(found, 1), axis=1))), names=["a", "b"])

    dealt = reduce(DataFrame.union, small).withColumn("unit", F.pmod("path", F.lit(units)))
    links.append(dealt.groupBy("unit").applyInArrow(compare, "a long, b long"))
    return compact_checkpoint(reduce(DataFrame.union, links).distinct())


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of a few sets."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts > 1
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(column, [first, first + 8192])
        held = np.zeros((len(sets), 8192), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        total += held @ held.T
    return total


def _compare(sets: list[np.ndarray], blocks: np.ndarray, across: bool, similarity: float) -> np.ndarray:
    """Which pairs are similar; with ``across``, only pairs from different blocks."""
    shared = _intersections(sets)
    sizes = np.array([len(s) for s in sets])
    similar = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(similar, False)
    return similar & (blocks[:, None] != blocks) if across else similar


def exact_links(documents: DataFrame, families: DataFrame, units: int, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """Compare all documents within each family by their whole n-gram sets.

    ``families`` has doc_id, family and copies (documents with that set). A
    family is cut into blocks of about 128, and each pair of blocks is compared
    by itself; small families are dealt to ``units`` groups. Returns rows of doc_id, links (copies of the similar others in that
    pair of blocks) and root (the least doc_id connected to it there).
    """
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = (
        families.join(sizes, "family")
        .where("size > 1")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(dealt, "doc_id")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                shingles(words.hashes[a:b], size).tobytes()
                for words in hashed_words(batch["text"])
                for a, b in zip(words.bounds, words.bounds[1:])
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.binary())], names)

    names = ["doc_id", "family", "copies", "blocks", "block", "shingles"]
    sets = texts.select("text", *names[:-1]).mapInArrow(
        to_sets, "doc_id long, family long, copies long, blocks int, block int, shingles binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    # Small families share a group, as a call for each would cost more than its work.
    alone = F.col("blocks") > 1
    pairs = pairs.withColumn("unit", F.when(alone, F.xxhash64("family", "low", "high")).otherwise(F.pmod(F.xxhash64("family"), F.lit(units))))

    def compare(unit: pa.Table) -> pa.Table:
        family = unit["family"].to_numpy()
        low, high = unit["low"].to_numpy(), unit["high"].to_numpy()
        order = np.lexsort((high, low, family))
        changes = np.flatnonzero(np.diff(family[order]) | np.diff(low[order]) | np.diff(high[order])) + 1
        ids, copies, block = (unit[c].to_numpy() for c in ("doc_id", "copies", "block"))
        binary, rows = unit["shingles"], []
        for own in np.split(order, changes):
            own = own[np.unique(ids[own], return_index=True)[1]]
            sets = [np.frombuffer(binary[int(i)].as_py(), dtype=np.uint64) for i in own]
            similar = _compare(sets, block[own], low[own[0]] != high[own[0]], similarity)
            root = ids[own].copy()
            while True:
                least = np.minimum(root, np.where(similar, root, np.iinfo(np.int64).max).min(1))
                if (least == root).all():
                    break
                root = least
            rows.append(np.stack([ids[own], similar @ copies[own], root]))
        return pa.table(list(map(pa.array, np.concatenate(rows, 1))), names=["doc_id", "links", "root"])

    return pairs.select("unit", "doc_id", "family", "copies", "block", "low", "high", "shingles").groupBy("unit").applyInArrow(
        compare, "doc_id long, links long, root long"
    )


def join_similar(documents: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """doc_id, class_id and links of every document in ``documents`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of ``size``
    words in a row is at least ``similarity``; A to Z count as lower case, and a
    shorter text is one n-gram. ``links`` is the number of other documents linked to
    one, and class_id the least doc_id of those connected to it by links. Texts
    that are null or without words are linked to nothing. Rows that share a doc_id
    count as copies of one another and get the same result.
    """
    shared_dir(documents.sparkSession)
    sketches = sketch_documents(documents, size).checkpoint()
    sets = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("set"), F.count("*").alias("copies"), F.first("signature").alias("signature")
    )
    sets = compact_checkpoint(sets)
    units = 1 + sets.count() // SETS_PER_UNIT
    families = connected_components(related_sets(sets, units, similarity)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family")
    )
    families = families.join(sets.select(F.col("set").alias("doc_id"), "copies"), "doc_id")
    found = compact_checkpoint(exact_links(documents, families, units, similarity, size))
    classes = connected_components(found.where("links > 0"), "doc_id", "root")
    linked = found.groupBy("doc_id").agg(F.sum("links").alias("others"))
    by_set = (
        sets.select("digest", "set", "copies")
        .join(classes.select(F.col("node").alias("set"), "component"), "set", "left")
        .join(linked.select(F.col("doc_id").alias("set"), "others"), "set", "left")
        .select(
            "digest",
            F.coalesce("component", "set").alias("class_id"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    joined = sketches.select("doc_id", "digest").join(by_set, "digest")
    joined = joined.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("links").alias("links"))
    return (
        documents.select(F.col("doc_id").cast("long"))
        .join(joined, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
