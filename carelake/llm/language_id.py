"""Telling the language of texts by filters of character n-grams.

A language contains an n-gram of four bytes if that is common in its training texts
(``LEAST_SHARE``) and not far more common in another language (``LEAST_RATIO``). All
languages share one bit-sliced Bloom filter: each slot has a bit per language, and the
conjunction of an n-gram's slots is the set of languages that contain it. Counting
these bits over a text, less those expected by chance, shows which language contains
most of it.

By ``LEAST_SHARE`` a language has at most 100,000 n-grams, whatever the corpus, so the
filter's size depends on the number of languages alone and it can be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.text import mix64
from carelake.session import shared_dir

LEAST_SHARE = 1e-5
LEAST_RATIO = 0.1
UNDETERMINED = "und"
SIZE = 4
#: With 100,000 n-grams in three slots each, a quarter of a language's bits are set.
SLOTS = 1 << 20
HASHES = 3
_GRAMS_AT_ONCE = 1 << 20

#: All letters outside ASCII count as letters; other bytes separate words.
_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class LanguageFilter(NamedTuple):
    """``slots`` has a row of packed bits per slot, a bit per language.

    ``chance`` is each language's share of n-grams that it seems to contain by chance.
    """

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def n_grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and n-gram (its bytes as a number) for all n-grams of a lower-case string column.

    Words are framed by single spaces. Works through long texts piece by piece.
    """
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    for start in range(int(offsets[0]), int(offsets[-1]), _GRAMS_AT_ONCE):
        stop = min(start + _GRAMS_AT_ONCE + SIZE - 1, int(offsets[-1]))
        letters = _LETTERS[data[start:stop]]
        many = len(letters) - SIZE + 1
        if many <= 0:
            continue
        gap = (letters[1:] == 0x20) & (letters[:-1] == 0x20)
        rows = np.searchsorted(offsets, np.arange(start, start + many), side="right") - 1
        keep = offsets[rows + 1] >= np.arange(start, start + many) + SIZE
        grams = np.zeros(many, dtype=np.uint64)
        for i in range(SIZE):
            grams = grams << np.uint64(8) | letters[i : i + many]
            if i < SIZE - 1:
                keep &= ~gap[i : i + many]
        yield rows[keep], grams[keep]


def _framed(texts: DataFrame, *columns: str) -> DataFrame:
    """The texts in lower case with a space before and after."""
    return texts.select(*columns, F.concat(F.lit(" "), F.lower("text"), F.lit(" ")).alias("text"))


def _count_n_grams(texts: DataFrame) -> DataFrame:
    """lang, gram and n over all texts, summed per task before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: list[str] = []
        keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

        def found() -> pa.RecordBatch:
            names = pa.array(languages, pa.string()).take(pa.array((keys >> np.uint64(8 * SIZE)).astype(np.int64)))
            grams = (keys & np.uint64(2 ** (8 * SIZE) - 1)).astype(np.int64)
            return pa.RecordBatch.from_arrays([names, pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

        for batch in batches:
            own = batch["lang"].to_pylist()
            languages += sorted(set(own) - set(languages))
            numbers = np.array([languages.index(name) for name in own], dtype=np.uint64)
            for rows, grams in n_grams(batch["text"]):
                new, many = np.unique(numbers[rows] << np.uint64(8 * SIZE) | grams, return_counts=True)
                keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, many]), len(keys)).astype(np.int64)
                if len(keys) > 4_000_000:
                    yield found()
                    keys, counts = keys[:0], counts[:0]
        yield found()

    return _framed(texts, "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _slots_of(grams: np.ndarray) -> np.ndarray:
    """The filter's slots for each n-gram, a row per hash."""
    return np.stack([mix64(grams, seed) % np.uint64(SLOTS) for seed in range(HASHES)]).astype(np.int64)


def train_languages(texts: DataFrame) -> LanguageFilter:
    """Learn the languages of ``texts``, which has text and lang, from all rows with both.

    Languages come in order of their n-grams in training, the most common first. Those
    whose texts have no word are not learned.
    """
    shared_dir(texts.sparkSession)
    texts = texts.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = _count_n_grams(texts).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "lang").toArrow()
    languages = totals["lang"].to_pylist()
    shares = counts.join(F.broadcast(texts.sparkSession.createDataFrame(totals)), "lang") if languages else counts.withColumn("all", F.lit(1))
    common = shares.withColumn("share", F.col("n") / F.col("all")).where(F.col("share") >= LEAST_SHARE)
    highest = F.max("share").over(Window.partitionBy("gram"))
    contained = common.withColumn("highest", highest).where(F.col("share") >= LEAST_RATIO * F.col("highest"))
    found = contained.select("lang", "gram").toArrow()
    slots = np.zeros((SLOTS, -(-len(languages) // 8)), dtype=np.uint8)
    chance = np.zeros(len(languages))
    for number, language in enumerate(languages):
        grams = found.filter(pc.equal(found["lang"], language))["gram"].to_numpy().astype(np.uint64)
        used = np.unique(_slots_of(grams))
        slots[used, number // 8] |= np.uint8(128 >> number % 8)
        chance[number] = (len(used) / SLOTS) ** HASHES
    return LanguageFilter(languages, slots, chance)


def predict_languages(documents: DataFrame, languages: LanguageFilter) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row of ``documents``, from its whole text alone.

    The language is the one that contains most of the text's n-grams; the score is its part of
    all languages' shares. A text that is null or has no letter is ``und`` with score 0, and so
    is every text if no language was learned. A text whose n-grams no language contains, or
    that is too short to have one, gets the most common language with score 0; so do ties.
    Columns named lang_pred or score are replaced, and text is dropped.
    """
    kept = [c for c in documents.columns if c not in ("text", "lang_pred", "score", "_lettered")]
    shared = documents.sparkSession.sparkContext.broadcast(tuple(languages))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, slots, chance = shared.value
        for batch in batches:
            hits, many = np.zeros((batch.num_rows, len(names))), np.zeros(batch.num_rows)
            for rows, grams in n_grams(batch["text"]) if names else ():
                sets = np.bitwise_and.reduce(slots[_slots_of(grams)], axis=0)
                own, starts = np.unique(rows, return_index=True)
                if len(own):
                    bits = np.unpackbits(sets, axis=1, count=len(names))
                    hits[own] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
                    many[own] += np.diff(np.append(starts, len(rows)))
            shares = np.maximum(0, hits / np.maximum(many, 1)[:, None] - chance) / (1 - chance)
            best = shares.argmax(1) if names else np.zeros(batch.num_rows, dtype=int)
            known = batch["_lettered"].to_numpy(zero_copy_only=False) & bool(names)
            score = np.where(known, shares.max(1, initial=0) / np.maximum(shares.sum(1), 1e-300), 0)
            labels = [names[i] if ok else UNDETERMINED for i, ok in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(labels, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    schema = documents.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return _framed(documents.select(*kept, text, lettered), *kept, "_lettered").mapInArrow(predict, schema)
