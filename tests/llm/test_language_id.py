"""Language prediction: n-grams against plain Python, and accuracy on held-out texts."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from carelake.llm import language_id
from carelake.llm.language_id import n_grams, predict_languages, train_languages

WORDS = {
    "en": "the house and this with which people between thought weather another morning",
    "de": "das haus und diese mit welche leute zwischen gedanke wetter andere morgen",
    "nl": "het huis en deze met welke mensen tussen gedachte weer andere ochtend",
    "el": "το σπίτι και αυτό με ποιο άνθρωποι μεταξύ σκέψη καιρός άλλο πρωί",
}


def plain_n_grams(text):
    letters = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in text.encode())
    grams = (letters[i : i + 4] for i in range(len(letters) - 3))
    return Counter(int.from_bytes(g) for g in grams if b"  " not in g)


def test_n_grams_equal_the_plain_version(monkeypatch):
    texts = ["", " a ", " in ", " the end, of 12 days ", " über ", " word" * 50, "  ", " x  y "]
    for at_once in (1 << 20, 7):  # long texts are read piece by piece
        monkeypatch.setattr(language_id, "_GRAMS_AT_ONCE", at_once)
        found = [Counter() for _ in texts]
        for rows, grams in n_grams(pa.array(["skipped", *texts]).slice(1)):
            for row, gram in zip(rows.tolist(), grams.tolist()):
                found[row][gram] += 1
        assert found == list(map(plain_n_grams, texts))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    write = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)).capitalize() + "."
    # Some texts of every language are labelled wrong.
    rows = [(i, write(lang, 20), lang if i % 21 else "de") for i, lang in enumerate(list(WORDS) * 150)]
    rows += [(1000, None, "fr"), (1001, "12 !", "fr"), (1002, "the end", None)]
    languages = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(languages.languages) == sorted(WORDS)
    new = [(i, write(lang, 3), lang) for i, lang in enumerate(list(WORDS) * 100)]
    odd = [(-1, None), (-2, ""), (-3, "1 + 1 = 2"), (-4, "q"), (-5, write("nl", 300_000)), (-5, "漢字漢字")]
    documents = spark.createDataFrame([r[:2] for r in new] + odd, "doc_id long, text string").withColumn("score", F.lit("old"))
    found = predict_languages(documents, languages)
    assert found.columns == ["doc_id", "lang_pred", "score"]
    rows = found.collect()
    by_id = {r.doc_id: r for r in rows[: len(new) + 5]}
    assert sum(by_id[i].lang_pred == lang for i, _, lang in new) > 0.97 * len(new)
    assert [by_id[i].lang_pred for i in (-1, -2, -3, -5)] == ["und", "und", "und", "nl"]
    assert by_id[-4][1:] == rows[-1][1:] == (languages.languages[0], 0)
    assert all(0 <= r.score <= 1 for r in rows)


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    languages = train_languages(documents)
    assert predict_languages(documents, languages).select("lang_pred", "score").first()[:] == ("und", 0)
    assert predict_languages(documents.limit(0), languages).count() == 0
