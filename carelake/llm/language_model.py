"""Scoring texts with a hashed maximum-entropy language model.

The next word's probability is the product of two softmaxes, over classes of
words and over the words of the class. Both add up weights of the context's
features: the word before (2-gram), the two words before (3-gram), and the second
word before alone (skip). Features share a hash table of weights.

The most frequent words are outcomes of these softmaxes. The others are classed by
their last two letters, which tell much about language and part of speech; within
such a class a word has its smoothed share of the class's training words, so every
text has a probability, unseen words included.

A growing vocabulary, as many words as twice the root of the training tokens, has
features of its own as well: each of its words with the outcome that follows, and each
with the frequent word before it. A pair multiplies
the probability of what follows by 1 + n / (s p), where n is how often it was seen,
p the probability without it and s a strength; all probabilities after the first word
are then divided by 1 + (occurrences of the first word) / s, which makes them add up
to 1 again. So these weights follow from counts, without gradient steps.

Training counts (two words before, next word) events over all training texts
with Spark, a table bounded by the softmaxes' outcomes, then takes gradient steps
whose sums run in Spark tasks. Counts of all words and pairs, which grow with the
corpus, are never gathered: each block of documents gets those of its own words. Only
the growing vocabulary is sent to all tasks, 8 bytes a word: 30 MB for 4e12 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import Words, hashed_words, mix64
from carelake.session import run_dir, shared_dir

FREQUENT = 256
CLASS_SIZE = 16
ENDINGS = 32
#: Symbols: frequent words, classes by ending, the end of a text, and its start (only as context).
END, START, SYMBOLS = FREQUENT + ENDINGS, FREQUENT + ENDINGS + 1, FREQUENT + ENDINGS + 2
WORD_CLASSES = FREQUENT // CLASS_SIZE
CLASSES = WORD_CLASSES + ENDINGS + 1
ROWS = 2048
#: Each block asks once for the counts of its own words and pairs. Larger blocks repeat
#: fewer of these questions; their texts and counts must fit in a task's memory.
WORDS_PER_BLOCK = 2_000_000
#: Strength of the Gaussian prior on all weights but those of no context.
PRIOR = 1.0
#: A context and outcome get a weight if their count is this many standard deviations
#: from the one expected without context.
DEVIATION = 3.0
#: Strength of the softmaxes against pairs of a word and the next symbol, and of a
#: class's word shares against pairs of words.
SYMBOL_STRENGTH = 100.0
WORD_STRENGTH = 200.0
#: Pair keys are numbers from here on; those of events are smaller.
PAIRS = 1 << 47


class LanguageModel(NamedTuple):
    """The frequent words (hashes in order and their symbols), the growing vocabulary, counts, and weights.

    ``weights`` has a row per hashed feature: a column per class, then one per
    frequent word. ``added`` is what each word of an ending class has on top of its
    count, ``unseen`` log10 of each such class's size with these additions.
    """

    words: np.ndarray
    symbols: np.ndarray
    vocabulary: np.ndarray
    tokens: int
    distinct: int
    ends: int
    added: float
    unseen: np.ndarray
    weights: np.ndarray


def _words(texts: pa.Array) -> Iterator[Words]:
    """Words and their endings, A to Z lower-cased in both, so that capitals change no score.

    Chunks are large, as each context is worked out once in a chunk.
    """
    return hashed_words(texts, fold_endings=True, chunk_bytes=4 << 20)


def _symbols(words: Words, known: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all words with an end after each text, and the places of these ends."""
    found = (words.endings % np.uint64(ENDINGS)).astype(np.int32) + FREQUENT
    if len(known):
        at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        found = np.where(known[at] == words.hashes, symbols[at], found)
    return np.insert(found, words.bounds[1:], END), words.bounds[1:] + np.arange(len(words.bounds) - 1)


def _contexts(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The two symbols before each one, as a number; texts begin with two starts."""
    before = np.concatenate([[START], symbols[:-1]])
    before[ends[:-1] + 1] = START
    second = np.concatenate([[START], before[:-1]])
    second[ends[:-1] + 1] = START
    return second.astype(np.int64) * SYMBOLS + before


def _feature_rows(contexts: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each context: none before, 2-gram, skip and 3-gram.

    Only 3-grams share rows, by their hash.
    """
    second, before = contexts // SYMBOLS, contexts % SYMBOLS
    single = 1 + 2 * SYMBOLS
    hashed = contexts * 2654435761 % 4294967291 % (ROWS - single) + single
    return np.stack([np.zeros_like(contexts), 1 + before, 1 + SYMBOLS + second, hashed], 1)


def _look_up(keys: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each key, 0 for those that the sorted ``known`` lacks."""
    if not len(known):
        return np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, counts[at], 0)


class Pairs(NamedTuple):
    """Keys of the pairs that end at each symbol, and where they count.

    ``symbol_keys`` tell the word before and the symbol, ``word_keys`` both words.
    ``after`` marks what follows a word of the growing vocabulary; ``rare`` the rarer
    words that follow a frequent one or a start, ``known`` those of them in that vocabulary.
    """

    symbol_keys: np.ndarray
    word_keys: np.ndarray
    after: np.ndarray
    rare: np.ndarray
    known: np.ndarray

    def seen(self) -> np.ndarray:
        """Keys to count in training, repeats included."""
        return np.concatenate([self.symbol_keys[self.after | self.known], self.word_keys[self.known]])

    def wanted(self) -> np.ndarray:
        """Keys whose counts a text's probability depends on, repeats included."""
        return np.concatenate([self.symbol_keys[self.after | self.rare], self.word_keys[self.known]])


def _pairs(words: Words, symbols: np.ndarray, vocabulary: np.ndarray) -> Pairs:
    hashes = np.insert(words.hashes, words.bounds[1:], 0)
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])  # 0 after an end, so at each start too
    by_ending = (symbols >= FREQUENT) & (symbols < END)
    known = by_ending & (_look_up(hashes, vocabulary, np.ones(len(vocabulary), dtype=np.int64)) > 0)
    rare = by_ending & ~np.concatenate([[False], by_ending[:-1]])
    key = lambda x, seed: ((mix64(mix64(before, seed) + x) >> np.uint64(17)) | np.uint64(PAIRS)).view(np.int64)
    after = np.concatenate([[False], known[:-1]])
    return Pairs(key(symbols.astype(np.uint64), 1), key(hashes, 2), after, rare, known & rare)


def _log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probabilities of classes, and of frequent words within their class."""
    total = weights[_feature_rows(contexts)].sum(1)
    classes, words = total[:, :CLASSES], total[:, CLASSES:].reshape(len(total), WORD_CLASSES, CLASS_SIZE)
    softmax = lambda x: x - x.max(-1, keepdims=True) - np.log(np.exp(x - x.max(-1, keepdims=True)).sum(-1, keepdims=True))
    return softmax(classes), softmax(words).reshape(len(total), FREQUENT)


def _class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < FREQUENT, symbols // CLASS_SIZE, symbols - FREQUENT + WORD_CLASSES)


def _count_words(texts: DataFrame) -> DataFrame:
    """word, ending and count over all texts, summed per task before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            rows = np.concatenate(kept, 1)
            words, first, group = np.unique(rows[0], return_index=True, return_inverse=True)
            counts = np.bincount(group, rows[2]).astype(np.int64)
            kept[:] = [np.stack([words, rows[1][first], counts.astype(np.uint64)])]
            columns = [words.view(np.int64), rows[1][first].astype(np.int32), counts]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["word", "ending", "n"])

        for batch in batches:
            for words in _words(batch["text"]):
                found, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                kept.append(np.stack([found, words.endings[first] % np.uint64(ENDINGS), counts.astype(np.uint64)]))
                if sum(x.shape[1] for x in kept) > 2_000_000:
                    batch_of_counts = summed()
                    if batch_of_counts.num_rows > 1_000_000:
                        kept.clear()
                        yield batch_of_counts
        if kept:
            yield summed()

    counted = texts.select("text").mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _count_events(texts: DataFrame, known: np.ndarray, symbols: np.ndarray, vocabulary: np.ndarray) -> DataFrame:
    """key and count of all events and pairs in all texts.

    An event's key is its context times SYMBOLS plus the next symbol.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        waiting = 0

        def summed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(kept), return_counts=True)
            kept.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

        for batch in batches:
            for words in _words(batch["text"]):
                found, ends = _symbols(words, known, symbols)
                kept += [_contexts(found, ends) * SYMBOLS + found, _pairs(words, found, vocabulary).seen()]
                waiting += sum(map(len, kept[-2:]))
                if waiting > 8_000_000:
                    waiting = 0
                    yield summed()
        if kept:
            yield summed()

    counted = texts.select("text").mapInArrow(count, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


def _gradient(events: DataFrame, weights: np.ndarray | None) -> np.ndarray:
    """Expected counts by feature row and outcome under ``weights``; the observed ones without."""
    shared = events.sparkSession.sparkContext.broadcast(weights)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, CLASSES + FREQUENT))
        for batch in batches:
            contexts, following, n = (batch[c].to_numpy() for c in ("context", "next", "n"))
            own, at = np.unique(contexts, return_inverse=True)
            for first in range(0, len(own), 4096):
                part = (at >= first) & (at < first + 4096)
                rows, group = _feature_rows(own[first : first + 4096]), at[part] - first
                seen = np.zeros((len(rows), CLASSES + FREQUENT))
                np.add.at(seen, (group, _class_of(following[part])), n[part])
                if shared.value is None:
                    frequent = following[part] < FREQUENT
                    np.add.at(seen, (group[frequent], CLASSES + following[part][frequent]), n[part][frequent])
                else:
                    classes, words = _log_probabilities(shared.value, own[first : first + 4096])
                    in_class = np.repeat(seen[:, :WORD_CLASSES], CLASS_SIZE, axis=1)
                    seen[:, CLASSES:] = np.exp(words) * in_class
                    seen[:, :CLASSES] = np.exp(classes) * seen[:, :CLASSES].sum(1, keepdims=True)
                for kind in rows.T:
                    order = np.argsort(kind)
                    used, starts = np.unique(kind[order], return_index=True)
                    total[used] += np.add.reduceat(seen[order], starts)
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    parts = events.mapInArrow(sums, "sums binary").collect()
    total = np.zeros((ROWS, CLASSES + FREQUENT))
    for part in parts:
        total += np.frombuffer(part["sums"], dtype=np.float32).reshape(total.shape)
    shared.destroy()
    return total


def _added_count(counts: DataFrame, top: list[int], total: np.ndarray, distinct: np.ndarray) -> float:
    """What to add to the counts of rarer words, so that each occurrence is likeliest given all others.

    ``top`` has the counts of the frequent words, which are left out; ``total`` and
    ``distinct`` the words by ending.
    """
    often = 1000  # counts above differ too little by what is added to tell anything
    words = np.zeros(often + 1)
    for row in counts.where(F.col("n") <= often).groupBy("n").agg(F.count("*").alias("words")).collect():
        words[row["n"]] = row["words"]
    np.subtract.at(words, [n for n in top if n <= often], 1)
    n = np.flatnonzero(words)
    rest = distinct.sum() - len(distinct) - words.sum()
    tried = 2.0 ** np.arange(-6, 7)
    fit = [
        (words[n] * n * np.log(n - 1 + a)).sum() + rest * a - (total * np.log(total + a * distinct)).sum() for a in tried
    ]
    return float(tried[np.argmax(fit)])


def train(texts: DataFrame, counts: DataFrame, rounds: int = 12) -> tuple[LanguageModel, DataFrame]:
    """Fit the model to all of ``texts``, whose words ``counts`` has from ``_count_words``.

    Returns the model and the table of its pairs, with key and n.
    """
    sizes = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    size = int(2 * sum(r["n"] for r in sizes) ** 0.5)
    ranked = counts.orderBy(F.desc("n"), "word").limit(FREQUENT + size).collect()
    top = ranked[:FREQUENT]
    vocabulary = np.sort(np.array([r["word"] for r in ranked[FREQUENT:]], dtype=np.int64).view(np.uint64))
    ends = texts.count()
    total, distinct = np.zeros(ENDINGS), np.ones(ENDINGS)  # one word stands for all unseen ones
    for row in sizes:
        total[row["ending"]] += row["n"]
        distinct[row["ending"]] += row["distinct"]
    for row in top:
        total[row["ending"]] -= row["n"]
        distinct[row["ending"]] -= 1
    added = _added_count(counts, [r["n"] for r in top], total, distinct)
    words = np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    known, symbols = words[order], order.astype(np.int32)
    written = run_dir(texts.sparkSession, "word-pairs")
    _count_events(texts, known, symbols, vocabulary).write.parquet(written)
    counted = texts.sparkSession.read.parquet(written)
    # There are at most SYMBOLS^3 events, whatever the corpus, so a fixed number of tasks does.
    events = counted.where(F.col("key") < PAIRS).select(
        F.floor(F.col("key") / SYMBOLS).alias("context"), (F.col("key") % SYMBOLS).cast("int").alias("next"), "n"
    )
    events = events.repartition("context").sortWithinPartitions("context").checkpoint().coalesce(12)
    observed = _gradient(events, None)
    weights = np.zeros_like(observed)
    weights[0, :CLASSES] = np.log(observed[0, :CLASSES] + 1)
    weights[0, CLASSES:] = np.log(observed[0, CLASSES:] + 1)
    change = np.zeros_like(weights)
    chosen = np.arange(ROWS)[:, None] == 0
    for number in range(rounds if ends else 0):
        expected = _gradient(events, weights)
        if number == 0:
            chosen = chosen | (np.abs(observed - expected) > DEVIATION * np.sqrt(expected + 1))
        # Scaled by the counts themselves, a step is as long for rare features as for common ones.
        slope = observed - expected - np.where(np.arange(ROWS)[:, None] > 0, PRIOR * weights, 0)
        change = 0.5 * change + 0.8 * slope / (observed + expected + 10 + PRIOR)
        weights += np.where(chosen, change, 0)
    model = LanguageModel(
        known,
        symbols,
        vocabulary,
        sum(r["n"] for r in sizes) + ends,
        sum(r["distinct"] for r in sizes) + (ends > 0),
        ends,
        added,
        np.log10(total + added * distinct),
        weights.astype(np.float32),
    )
    return model, counted.where(F.col("key") >= PAIRS)


def _token_logs(part: Words, keys: np.ndarray, counts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """log10 probability of each word and of the end after each text, given the counts of words and pairs."""
    symbols, ends = _symbols(part, model.words, model.symbols)
    contexts, at = np.unique(_contexts(symbols, ends), return_inverse=True)
    logs = np.empty(len(symbols))
    order = np.argsort(at, kind="stable")
    bounds = np.searchsorted(at[order], np.arange(0, len(contexts) + 4096, 4096))
    for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
        rows = order[a:b]
        classes, frequent = _log_probabilities(model.weights, contexts[n * 4096 : (n + 1) * 4096])
        group, following = at[rows] - n * 4096, symbols[rows]
        inside = np.where(following < FREQUENT, frequent[group, np.minimum(following, FREQUENT - 1)], 0)
        logs[rows] = (classes[group, _class_of(following)] + inside) / np.log(10)
    pairs = _pairs(part, symbols, model.vocabulary)
    after, rare = pairs.after, pairs.rare
    seen = np.insert(_look_up(part.hashes.view(np.int64), keys, counts), part.bounds[1:], 0)
    with_symbol = np.zeros(len(symbols), dtype=np.int64)
    with_symbol[after | rare] = _look_up(pairs.symbol_keys[after | rare], keys, counts)
    before = seen[np.flatnonzero(after) - 1]
    logs[after] = np.log10((with_symbol[after] + SYMBOL_STRENGTH * 10 ** logs[after]) / (before + SYMBOL_STRENGTH))
    by_ending = (symbols >= FREQUENT) & (symbols < END)
    share = np.ones(len(symbols))
    share[by_ending] = (seen[by_ending] + model.added) / 10 ** model.unseen[symbols[by_ending] - FREQUENT]
    with_word = np.zeros(len(symbols), dtype=np.int64)
    with_word[pairs.known] = _look_up(pairs.word_keys[pairs.known], keys, counts)
    share[rare] = (with_word[rare] + WORD_STRENGTH * share[rare]) / (with_symbol[rare] + WORD_STRENGTH)
    return logs + np.log10(share)


def _score_texts(texts: pa.Array, keys: np.ndarray, counts: np.ndarray, model: LanguageModel) -> list[np.ndarray]:
    """n_tokens, n_known, base_score and score of each text, given the counts of its words and pairs."""
    results = []
    log_total = np.log10(model.tokens + model.distinct + 1)
    for part in _words(texts):
        seen = np.insert(_look_up(part.hashes.view(np.int64), keys, counts), part.bounds[1:], model.ends)
        ends = part.bounds[1:] + np.arange(len(part.bounds) - 1)
        starts = np.concatenate([[0], ends[:-1] + 1])
        sums = lambda x: np.add.reduceat(x, starts)
        lengths = ends - starts + 1
        base = sums(np.log10(seen + 1)) - lengths * log_total
        results.append(np.stack([lengths, sums((seen > 0).astype(float)), base, sums(_token_logs(part, keys, counts, model))]))
    return list(np.concatenate(results, 1)) if results else [np.zeros(0)] * 4


def _blocks(tokens: int) -> int:
    return 1 + tokens // WORDS_PER_BLOCK


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents where ``held_out`` is false and score all of them.

    ``documents`` has doc_id and text; a null text is empty. Words are told
    apart by 64-bit hashes, A to Z lower-cased; each text has an end token.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed word counts) and
    score (that of the model). Without training texts only the base is meaningful.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where(~F.col("held_out")).select("text")
    counts = _count_words(training).checkpoint()
    model, pairs = train(training, counts)
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    blocks = _blocks(model.tokens)
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int"))
    dealt = dealt.repartition("block")

    def own_keys(block: pa.Table) -> pa.Table:
        model = LanguageModel(*shared.value)
        found = [np.zeros(0, dtype=np.int64)]
        for chunk in block["text"].chunks:
            for words in _words(chunk):
                symbols, _ = _symbols(words, model.words, model.symbols)
                pairs = _pairs(words, symbols, model.vocabulary)
                found.append(np.unique(np.concatenate([words.hashes.view(np.int64), pairs.wanted()])))
        keys = np.unique(np.concatenate(found))
        number = np.full(len(keys), block["block"][0].as_py(), dtype=np.int32)
        return pa.table([pa.array(number), pa.array(keys)], names=["block", "key"])

    wanted = dealt.groupBy("block").applyInArrow(own_keys, "block int, key long")
    known = counts.select(F.col("word").alias("key"), "n").union(pairs.select("key", "n"))
    answers = wanted.join(known, "key").select("block", "key", "n")

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys = answers["key"].to_numpy()
        order = np.argsort(keys)
        keys, seen = keys[order], answers["n"].to_numpy()[order]
        text = block["text"].combine_chunks()
        chunks = text.chunks if isinstance(text, pa.ChunkedArray) else [text]
        model = LanguageModel(*shared.value)
        parts = [_score_texts(c, keys, seen, model) for c in chunks]
        tokens, known, base, score = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0)] * 4
        columns = [
            block["doc_id"].cast(pa.int64()),
            block["held_out"],
            pa.array(tokens.astype(np.int64)),
            pa.array(known.astype(np.int64)),
            pa.array(np.full(len(tokens), model.tokens, dtype=np.int64)),
            pa.array(base),
            pa.array(score),
        ]
        return pa.table(columns, names=names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
