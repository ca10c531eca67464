"""Aligning the tokens of two vocabularies over a corpus.

Both vocabularies cut the same bytes (a space and the text) into tokens. Offsets
where tokens of both end cut a text into groups, and link the two tokens that end
there. How often two ids are linked in the whole corpus tells which token of one
vocabulary stands for which of the other.

Copies of a text align alike, so documents are first grouped by their full text;
each distinct text is tokenised and aligned once and counts as often as it occurs.
Of two linked tokens the shorter is the end of the longer one, so there are at
most as many pairs of linked ids as the vocabularies' tokens have bytes: a table
of that size, about half a million, is broadcast, whatever the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.vocabularies import ByteVocabulary, PieceVocabulary
from carelake.session import run_dir

_TEXTS_AT_ONCE = 500
#: A pair of linked ids is one number: the first id, then so many bits for the second.
_ID_BITS = 24
_MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Alignment(NamedTuple):
    """Places of linked tokens: the n-th group ends with token ``a[n]`` of one list and ``b[n]`` of the other."""

    a: np.ndarray
    b: np.ndarray


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Link tokens that end at the same byte, given the tokens' lengths in bytes (at least 1)."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    at = np.searchsorted(ends_b, ends_a)
    linked = np.flatnonzero(ends_b[np.minimum(at, len(ends_b) - 1)] == ends_a) if len(ends_b) else at[:0]
    return Alignment(linked, at[linked])


class _GroupText:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int):
        numbers = [str(id).encode() for id in range(ids)]
        self.comma, self.bar, self.semicolon = (np.array([n + mark for n in numbers], dtype=object) for mark in (b",", b"|", b";"))

    def digest(self, a: np.ndarray, b: np.ndarray, groups: Alignment) -> str:
        """SHA-256 in hex of the groups of two lists of ids that end together."""
        tokens_a, tokens_b = self.comma[a], self.comma[b]
        tokens_a[groups.a], tokens_b[groups.b] = self.bar[a[groups.a]], self.semicolon[b[groups.b]]
        written = np.empty(len(a) + len(b), dtype=object)
        # Before a token of one list come the other's tokens of earlier groups, or of its own group too.
        earlier = np.concatenate([[0], groups.b + 1])[np.searchsorted(groups.a, np.arange(len(a)))]
        written[np.arange(len(a)) + earlier] = tokens_a
        written[np.arange(len(b)) + groups.a[np.searchsorted(groups.b, np.arange(len(b)))] + 1] = tokens_b
        return hashlib.sha256(b"".join(written.tolist())[:-1]).hexdigest()


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _align_texts(texts: DataFrame, folder: str) -> DataFrame:
    """Tokenise and align each row of text and copies; ``links`` holds a number per pair of linked ids."""

    def align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteVocabulary(folder, special_is_text=True), PieceVocabulary(folder)
        bytes_a, bytes_b = (np.array(v.token_bytes(), dtype=object) for v in (first, second))
        sizes_a, sizes_b = (np.array([len(token) for token in tokens]) for tokens in (bytes_a, bytes_b))
        groups_text = _GroupText(max(len(bytes_a), len(bytes_b)))

        def measure(text: str) -> tuple:
            whole = b" " + text.encode()
            a, b = first.encode(" " + text), second.encode(text)
            if b"".join(bytes_a[a].tolist()) != whole or b"".join(bytes_b[b].tolist()) != whole:
                return 0, 0, 0, b"", ""
            groups = align(sizes_a[a], sizes_b[b])
            links = a[groups.a].astype(np.int64) << _ID_BITS | b[groups.b]
            return len(a), len(b), len(groups.a), links.tobytes(), groups_text.digest(a, b, groups)

        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                found = [pa.array(c, t) for c, t in zip(zip(*map(measure, part["text"].to_pylist())), types)]
                yield pa.RecordBatch.from_arrays([part["text_key"], part["copies"], *found], names)

    names = ["text_key", "copies", "n_a", "n_b", "n_groups", "links", "groups_sha256"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    schema = "text_key binary, copies long, n_a long, n_b long, n_groups long, links binary, groups_sha256 string"
    return texts.select(_text_key(F.col("text")).alias("text_key"), "copies", "text").mapInArrow(align_all, schema)


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch and the bounds of each row's."""
    texts = [np.frombuffer(links, dtype=np.int64) for links in batch["links"].to_pylist()]
    return np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def _count_pairs(aligned: DataFrame) -> DataFrame:
    """pair and count: how often each pair of ids is linked, copies of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                links, bounds = _links(part)
                own, at = np.unique(links, return_inverse=True)
                copies = np.repeat(part["copies"].to_numpy(), np.diff(bounds))
                found = np.zeros(len(own), dtype=np.int64)
                np.add.at(found, at, copies)
                pairs, at = np.unique(np.concatenate([pairs, own]), return_inverse=True)
                counts, added = np.zeros(len(pairs), dtype=np.int64), np.concatenate([counts, found])
                np.add.at(counts, at, added)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return aligned.select("copies", "links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _measure_links(aligned: DataFrame, pair_counts: pa.Table) -> DataFrame:
    """Replace each text's links by n_links, n_best and count_sum."""
    pairs, counts = (pair_counts[c].to_numpy() for c in ("pair", "n"))
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    _, second = np.unique(pairs & ((1 << _ID_BITS) - 1), return_inverse=True)
    highest = np.zeros(len(pairs), dtype=np.int64)
    np.maximum.at(highest, second, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[second]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                links, bounds = _links(part)
                at = np.searchsorted(pairs, links)
                total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])
                sums = [np.diff(bounds), total(best[at]), total(counts[at])]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *map(pa.array, sums)], [*kept, "n_links", "n_best", "count_sum"])

    kept = ["text_key", "n_a", "n_b", "n_groups", "groups_sha256"]
    schema = "text_key binary, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return aligned.select(*kept, "links").mapInArrow(measure, schema)


def align_vocabularies(documents: DataFrame, tokenizers: str) -> DataFrame:
    """How the tokens of each document in two vocabularies align.

    ``documents`` has doc_id and text; ``tokenizers`` is the folder of the byte-level
    vocabulary (a) and the word-piece one (b). Strings of special tokens in texts are
    plain text. Returns a row per input row: doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links whose ids are linked most often among all with the same id
    of b, ties included), count_sum (over the links, how often the corpus links their
    ids) and groups_sha256, the digest of ``a1,a2|b1;a3|b2,b3``. Texts that are null or
    empty, or that a vocabulary does not give back byte by byte, have no tokens:
    zeros and an empty string. Texts of any length are aligned whole.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    distinct = texts.where(F.col("text") != "").groupBy("text").agg(F.count("*").alias("copies"))
    written = run_dir(documents.sparkSession, "token-alignment")
    _align_texts(distinct, tokenizers).write.option("compression", "zstd").parquet(written)
    aligned = documents.sparkSession.read.parquet(written)
    measures = _measure_links(aligned, _count_pairs(aligned).toArrow())
    # Documents without a text match nothing; a key of their own each spreads them over the join's tasks.
    key = F.when(F.col("text") != "", _text_key(F.col("text"))).otherwise(F.col("doc_id").cast("string").cast("binary"))
    found = texts.select("doc_id", key.alias("text_key")).join(measures, "text_key", "left")
    columns = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _MEASURES]
    return found.select("doc_id", *columns, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
