"""The stages that prepare a corpus, on small made-up documents."""

from __future__ import annotations

import os
import random

import numpy as np

from corpus_pipeline import keep_one_of_similar, mix, pack_sequences, remove_repeated_lines

from carelake.llm.vocabularies import ByteVocabulary

DOCUMENT = "doc_id long, text string, source string, n_chars long"


def words(rng, many):
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(many))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", len(t)) for i, t in texts], DOCUMENT)


def test_short_texts_lose_common_lines_and_near_copies_keep_theirs(spark):
    rng = random.Random(7)
    header = words(rng, 12)
    own = {i: words(rng, 9) for i in range(20)}
    copied = [words(rng, 30) for _ in range(6)]
    near = {100 + i: "\n".join([*copied, f"x{i}"]) for i in range(20)}
    texts = [(i, f"{header}\n{t}") for i, t in own.items()] + list(near.items())
    found = {r.doc_id: r for r in remove_repeated_lines(spark, table(spark, texts), "").collect()}
    assert {i: r.text for i, r in found.items()} == own | near
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_sequences_follow_the_training_order(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, rng.randrange(1, 500)), "abc"[i % 3], 0) for i in range(1500)]
    mixed = mix(spark, spark.createDataFrame(rows, DOCUMENT), "").checkpoint()
    found = pack_sequences(spark, mixed, "").collect()
    sequences, times = (np.array([r[c] for r in found]) for c in ("sequence_id", "position"))
    assert len({(r.sequence_id, r.offset) for r in found}) == len(found)
    assert set(sequences) == set(range(max(sequences) + 1))
    assert np.corrcoef(sequences, times)[0, 1] > 0.95
    early = [r.doc_id % 3 for r in found if r.sequence_id < max(sequences) / 4]
    late = [r.doc_id % 3 for r in found if r.sequence_id > max(sequences) * 3 / 4]
    assert late.count(0) > 2 * early.count(0)  # the weight of this source rises


def test_sequences_hold_the_tokens_of_their_documents(spark):
    rng = random.Random(10)
    texts = {None: "no id", 1: "", 2: words(rng, 900)} | {i: words(rng, 20) for i in range(3, 30)}
    rows = [(i, t, "s", len(t), n / 30) for n, (i, t) in enumerate(texts.items())]
    found = pack_sequences(spark, spark.createDataFrame(rows, f"{DOCUMENT}, position double"), "").collect()
    vocabulary = ByteVocabulary(os.environ["TOKENIZER_DIR"])
    assert all(len(r.ids) == 4 * r.length for r in found)
    for doc_id, text in texts.items():
        pieces = sorted((r.piece, bytes(r.ids)) for r in found if r.doc_id == doc_id)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*vocabulary.encode(text), 2]


def test_one_row_stays_of_repeated_rows(spark):
    rng = random.Random(9)
    a, b, c, d = (words(rng, 30) for _ in range(4))
    texts = [(1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, c), (None, c.upper()), (4, d)]
    found = keep_one_of_similar(spark, table(spark, texts), "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in found) == [(0, c), (1, a), (3, b), (4, d)]
