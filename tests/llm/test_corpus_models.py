"""Mixing, packing, scoring, grading, search and similarity against brute force."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm import language_model, metric_tree
from carelake.llm.hash_forest import nearest_neighbours
from carelake.llm.language_model import score_documents
from carelake.llm.metric_tree import highest_products
from carelake.llm.mixing import in_training_order, mix_sources, targets
from carelake.llm.packing import pack, plan_sequences, tokenize
from carelake.llm.quality import grade_documents, train_grades
from carelake.llm.similarity_join import join_similar

DOCUMENT = "doc_id long, text string, source string"


def prose(rng, words, common="the of and to in a is that".split()):
    """Made-up text: common words between random ones."""
    return " ".join(rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(5000)}" for _ in range(words))


def test_targets_share_what_others_cannot_take():
    assert targets([10, 100, 100], [3, 1, 2], 150, 0, 2) == pytest.approx([20, 130 / 3, 260 / 3])
    assert targets([10, 100], [1, 1], 1000, 0, 2) == pytest.approx([20, 200])
    assert targets([10, 100], [1, 1], 0, 1, 2) == pytest.approx([10, 100])
    assert targets([], [], 0, 0, 2) == []


def test_a_mix_meets_its_targets_in_training_order(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(9000, None, "a"), (9001, "", "b"), (9001, "", "b")]
    mixed = mix_sources(spark.createDataFrame(rows, DOCUMENT).withColumn("size", F.lit("old")))
    found = mixed.collect()
    assert len(found) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
        assert all(r.taken == r.size * len(r.positions) and r.taken <= 2 * r.size for r in own)
    assert sum(r.taken for r in found) == pytest.approx(1.5 * sum(r.size for r in found), rel=0.02)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, found))
    firsts = [min(r.positions, default=2) for r in found]  # unused documents come last
    assert firsts == sorted(firsts)
    times = [r.position for r in in_training_order(mixed).collect()]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1
    heavy = [t for r in found if r.source == "a" for t in r.positions]
    assert np.mean(heavy) > 0.55  # the heaviest source comes late
    assert mix_sources(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_plans_place_every_length(spark):
    rng = np.random.default_rng(2)
    for counts in (rng.integers(0, 50, 65), np.eye(65, dtype=int)[3] * 1000, np.zeros(65, dtype=int), np.eye(65, dtype=int)[64] * 7):
        counts[0] = 0
        plan = plan_sequences(counts.astype(float))
        used = Counter()
        for lengths, many in plan:
            assert sum(lengths) <= 64 and many > 0
            for n in lengths:
                used[n] += many
        assert used == Counter({n: int(c) for n, c in enumerate(counts) if c})
    full = rng.integers(100, 200, 65)
    full[0] = 0
    sequences = sum(many for _, many in plan_sequences(full.astype(float)))
    assert sequences <= 1.01 * (full @ np.arange(65)) / 64 + 1


def test_packed_pieces_are_the_documents_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "<|endoftext|> it's", "a <|endoftext|>  b<|endoftext|><|endoftext|>", "été \U0001f600\r\n\t  x", "long word " * 900, "a" * 5000, "same", "same"]
    documents = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCUMENT)
    pieces = pack(tokenize(documents, folder)).collect()
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.length for r in own[1:]] == [1024] * (len(own) - 1)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
    places = defaultdict(list)
    for r in pieces:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist()
        assert sum(n for _, n in own) <= 1024
    assert pack(tokenize(documents.limit(0), folder)).count() == 0


def test_scores_beat_word_counts_on_held_out_texts(spark):
    rng = random.Random(3)
    languages = ["the of and to in a is that".split(), "der die und in den von zu das".split()]
    rows = [(i, prose(rng, rng.randrange(60), rng.choice(languages)), "s") for i in range(1500)] + [(-1, None, "s"), (-2, "The\x0bOF", "s")]
    documents = spark.createDataFrame(rows, DOCUMENT)
    found = {r.doc_id: r for r in score_documents(documents, F.col("doc_id") % 7 == 2).collect()}
    words = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(w for i, text, _ in rows if i % 7 != 2 or i < 0 for w in words(text))
    tokens = sum(counts.values())
    for i, text, _ in rows:
        row = found[i]
        base = sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in words(text))
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.train_tokens) == (len(words(text)), tokens)
        assert row.n_known == sum(counts[w] > 0 for w in words(text))
    held_out = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)
    assert score_documents(documents.limit(0), F.lit(False)).count() == 0


def test_probabilities_of_the_next_word_add_up(spark):
    rng = random.Random(8)
    texts = spark.createDataFrame([(prose(rng, 30),) for _ in range(400)], "text string").persist()
    counts = language_model._count_words(texts).persist()
    model, pairs = language_model.train(texts, counts, rounds=3)
    known = np.array(sorted([tuple(r) for r in counts.select("word", "n").union(pairs).collect()]))
    vocabulary = sorted({w for r in texts.collect() for w in r.text.split()})
    for start in ("the", "w7 of", vocabulary[-1], "neverseen"):
        column = pa.array([f"{start} {w}" for w in vocabulary] + [start])
        (part,) = language_model._words(column)
        logs = language_model._token_logs(part, known[:, 0], known[:, 1], model)
        place = len(start.split())
        following = 10 ** logs[np.arange(len(column)) * (place + 2) + place]
        # Each class by ending keeps a share for one unseen word.
        seen_endings = {}
        for word in (f"unseen{n:03d}" for n in range(1000)):
            (one,) = language_model._words(pa.array([f"{start} {word}"]))
            seen_endings.setdefault(int(one.endings[-1] % language_model.ENDINGS), 10 ** language_model._token_logs(one, known[:, 0], known[:, 1], model)[place])
        unseen = sum(seen_endings.values())
        assert len(seen_endings) >= language_model.ENDINGS - 2
        assert following.sum() + unseen == pytest.approx(1, abs=0.002)


def test_capitals_change_no_score(spark):
    rng = random.Random(7)
    texts = [prose(rng, 30, "government nation station the of".split()) for _ in range(300)]
    rows = [(i, t.upper() if i % 2 else t) for i, t in enumerate(texts)] + [(1000 + i, t) for i, t in enumerate(texts)]
    rows += [(2000 + i, t.upper()) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_documents(documents, F.col("doc_id") >= 1000).collect()}
    assert all(found[1000 + i] == pytest.approx(found[2000 + i]) for i in range(len(texts)))


def test_grades_of_held_out_documents(spark):
    rng = random.Random(4)
    make = (lambda: prose(rng, 60) + " awful", lambda: "spam!! " * rng.randrange(5, 60), lambda: prose(rng, 60))
    rows = [(i, make[i % 3](), i % 3) for i in range(1200)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    rated = spark.createDataFrame([(i, g) for i, _, g in rows if i < 900] + [(1, None), (None, 1)], "doc_id long, grade int")
    model = train_grades(documents, rated)
    found = {r.doc_id: r for r in grade_documents(documents, model).collect()}
    assert len(found) == 1202
    right = [found[i].selected == (g == 2) for i, _, g in rows if i >= 900]
    assert np.mean(right) > 0.95
    mean = [np.mean([found[i].expected_grade for i, _, g in rows if g == k and i >= 900]) for k in range(3)]
    assert mean == sorted(mean)
    assert train_grades(documents, rated.limit(0)) is None
    assert grade_documents(documents, None).where("selected").count() == 1202


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.4).tolist()) for i in range(6000)]
    rows += [(i, rows[0][1]) for i in range(7000, 7100)]
    odd = [(8000, None), (8020, [float("nan")] * 16), (8040, [None, 1.0]), (8060, [float("inf")]), (8100, []), (None, [1.0])]
    return rows, spark.createDataFrame(rows + odd + [(8200, [0.0] * 16)], "vec_id long, v array<double>").repartition(5)


def partners(found):
    by_query = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(by_query[r.query_id]) + 1
        by_query[r.query_id].append((r.vec_id, r.score))
    return by_query


def test_most_of_the_nearest_neighbours_are_found(vectors):
    rows, table = vectors
    found = partners(nearest_neighbours(table, "vec_id", "v", every=100, nearest=20))
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    assert set(found) == {i for i in ids if i % 100 == 0}
    hits = 0
    for i, own in found.items():
        scores = matrix @ matrix[list(ids).index(i)]
        best = [int(ids[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:20]
        hits += len(set(best) & {vec_id for vec_id, _ in own})
        assert len(own) == 20
    assert hits / (20 * len(found)) >= 0.9


def test_highest_products_are_exact(vectors):
    rows, table = vectors
    found = partners(highest_products(table, "vec_id", "v", every=100, highest=5))
    rows = [*rows, (8200, [0.0] * 16)]
    ids, matrix = np.array([i for i, _ in rows]), np.floor(256 * np.array([v for _, v in rows])).astype(int)
    assert set(found) == {i for i in ids if i % 100 == 0}
    for i, own in found.items():
        scores = matrix @ matrix[list(ids).index(i)]
        assert own == [(ids[j], scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
    assert highest_products(table.limit(0), "vec_id", "v", every=1).count() == 0


@pytest.mark.parametrize("size", [100, 2**27])
def test_a_page_is_compared_with_all_queries_at_once(monkeypatch, size):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-size, size, (1000, 8))
    vectors[500:600] = vectors[:100]  # ties
    ids, visits = np.arange(1000) * 3, []
    visit = metric_tree._Search.visit
    monkeypatch.setattr(metric_tree._Search, "visit", lambda self, page, queries: visits.append(page) or visit(self, page, queries))
    pages = metric_tree._Pages(vectors)
    found = np.stack(metric_tree._Search(pages, vectors[:300], ids, ids[:300], 5).run(), 1)
    products = vectors[:300] @ vectors.T
    for q in range(300):
        best = [row for row in np.lexsort((ids, -products[q])) if row != q][:5]
        assert found[found[:, 0] == q, 1:].tolist() == [[row, products[q, row]] for row in best]
    assert len(visits) <= 2 * len(pages.rows)


def test_similar_documents_are_all_linked(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "one two", "One two", "one two three"]
    for _ in range(60):
        words = prose(rng, rng.randrange(5, 300)).split()
        for _ in range(rng.randrange(1, 8)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
    shared = prose(rng, 60)
    texts += [f"{shared} {prose(rng, 60)}" for _ in range(300)]
    large = prose(rng, 200).split()
    texts += [" ".join(large[:at] + ["changed"] + large[at:]) for at in range(200)] + [" ".join(large)] * 50
    order = list(range(len(texts)))
    rng.shuffle(order)
    documents = spark.createDataFrame([(i, texts[i], "s") for i in order], DOCUMENT)
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        if words:
            sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))}
    links, group = Counter(), {i: i for i in order}
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                if old != new:
                    group = {k: new if g == old else g for k, g in group.items()}
    found = {r.doc_id: r for r in join_similar(documents).collect()}
    assert {i: (r.class_id, r.links) for i, r in found.items()} == {i: (group[i], links[i]) for i in order}
    assert join_similar(documents.limit(0)).count() == 0


def test_held_out_part_is_a_seventh():
    assert abs(sum(zlib.crc32(str(i).encode()) % 7 == 2 for i in range(7000)) - 1000) < 150


def test_texts_of_one_and_a_half_million_words_share_their_counts():
    assert [language_model._blocks(tokens) for tokens in (0, 1_500_000, 2_000_000)] == [1, 1, 2]
