"""Token alignment against a plain Python version, and encoding of very long texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from carelake.llm.token_alignment import align_vocabularies
from carelake.llm.vocabularies import ByteVocabulary

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def byte_tokenizer():
    return tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def byte_ids(tokenizer, text, special_is_text):
    tokenizer.encode_special_tokens = special_is_text
    return tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 300_000, "a" + "\n" * 200_000 + "b c", "x<|endoftext|>y", "\t" * 150_000 + "<|endoftext|>"])
@pytest.mark.parametrize("special_is_text", [True, False])
def test_long_runs_of_white_space_are_encoded(byte_tokenizer, text, special_is_text):
    found = ByteVocabulary(FOLDER, special_is_text).encode(text)
    assert found.tolist() == byte_ids(byte_tokenizer, text, special_is_text)


def piece_tokens(model, text):
    ids = model.encode(text)
    byte = lambda id: bytes([int(model.id_to_piece(id)[3:5], 16)])
    return [(i, byte(i) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in ids]


def test_alignment_equals_the_plain_version(spark, byte_tokenizer):
    texts = [
        "The governor's unbelievable speech, 1234567!", "The governor's speech", "same text", "same text", "same text",
        None, "", " ", "  two  spaces ", "a\nb\t\tc\r\n", "café naïve 日本語 \U0001f600", "▁ mark", "<s> </s> <0x41> <|endoftext|>",
        "ﬁ   é", "x\x00y", "word " * 5000, " " * 120_000,
    ]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(3, "same text", "old"), (None, "no id", None)]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    byte_of = {id: token for id, token in enumerate(ByteVocabulary(FOLDER).token_bytes())}
    groups, linked = {}, Counter()
    for n, (_, text, _) in enumerate(rows):
        a = [(i, byte_of[i]) for i in byte_ids(byte_tokenizer, " " + (text or ""), True)]
        b = piece_tokens(model, text or "")
        whole = (" " + (text or "")).encode()
        groups[n] = []
        if not text or any(b"".join(token for _, token in tokens) != whole for tokens in (a, b)):
            continue
        own_a, own_b, end_a, end_b = [], [], 0, 0
        a, b = iter(a), iter(b)
        while end_a < len(whole) or end_b < len(whole):
            if end_a <= end_b:
                own_a.append(next(a))
                end_a += len(own_a[-1][1])
            else:
                own_b.append(next(b))
                end_b += len(own_b[-1][1])
            if end_a == end_b:
                groups[n].append(([i for i, _ in own_a], [i for i, _ in own_b]))
                linked[own_a[-1][0], own_b[-1][0]] += 1
                own_a, own_b = [], []
    highest = {}
    for (_, b), count in linked.items():
        highest[b] = max(highest.get(b, 0), count)
    expected = []
    for n, (doc_id, _, _) in enumerate(rows):
        links = [(a[-1], b[-1]) for a, b in groups[n]]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[n])
        expected.append((
            doc_id, sum(len(a) for a, _ in groups[n]), sum(len(b) for _, b in groups[n]), len(links), len(links),
            sum(linked[x] == highest[x[1]] for x in links), sum(linked[x] for x in links),
            hashlib.sha256(written.encode()).hexdigest() if links else "",
        ))
    documents = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    found = align_vocabularies(documents, FOLDER)
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert sum(e[1] > 0 for e in expected) > 10
    assert align_vocabularies(documents.limit(0), FOLDER).count() == 0
    assert align_vocabularies(documents.where("text IS NULL"), FOLDER).select("n_a").first()[0] == 0
