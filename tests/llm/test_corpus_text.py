"""Word hashing, sharding, line removal and chat formatting against plain Python."""

from __future__ import annotations

import hashlib
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from helpers import plan_text
from pyspark.sql import functions as F

from carelake.llm.chat import conversation_digests, escape, expand_conversations, unescape
from carelake.llm.line_dedup import drop_boilerplate_lines, host, html_lines
from carelake.llm.sharding import assign_shards, lookup_table
from carelake.llm.text import hashed_words, shingles

ODD_TEXTS = [None, "", " \t\n", "one", "One  two\x0bthree", " a b c", "a" * 9000 + " b", "x y " * 3000, "ein Über"]


def test_words_are_told_apart_like_in_python():
    by_word = {}
    for words in hashed_words(pa.array(ODD_TEXTS)):
        for row, (a, b) in enumerate(zip(words.bounds, words.bounds[1:]), words.first):
            expected = (ODD_TEXTS[row] or "").encode().lower().split()
            assert b - a == len(expected)
            for word, hashed in zip(expected, words.hashes[a:b]):
                assert by_word.setdefault(word, hashed) == hashed
    assert len(set(by_word.values())) == len(by_word)


def test_a_slice_of_a_column_has_its_own_words():
    column = pa.array(["a b", "c", "d e f"])
    whole = next(hashed_words(column)).hashes
    assert list(next(hashed_words(column.slice(1))).hashes) == list(whole[2:])


def test_hashing_a_large_column_takes_little_memory():
    column = pa.array(["some words of a made-up text " * 50] * 10_000)
    tracemalloc.start()
    for _ in hashed_words(column):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_shingles_of_short_and_repeated_texts():
    words = next(hashed_words(pa.array(["a b c d e f a b c d e", "a b"])))
    assert len(shingles(words.hashes[:11])) == 6
    assert len(shingles(words.hashes[11:])) == 1
    assert len(shingles(words.hashes[:0])) == 0


def test_shards_are_even_and_stay_when_one_goes():
    names = [f"s{i}" for i in range(20)]
    before, after = lookup_table(names, 10007), lookup_table(names[:-1], 10007)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if names[a] != "s19")
    assert moved < 0.15 * len(before)
    with pytest.raises(ValueError):
        lookup_table(names, 10000)


def test_rows_with_one_key_share_a_shard_and_null_keys_are_spread(spark):
    rows = spark.range(4000).select((F.col("id") % 50).alias("key"), F.col("id").alias("shard"), F.col("id").alias("n"))
    rows = rows.withColumn("key", F.when(F.col("n") % 4 > 0, F.col("key")))
    placed = assign_shards(rows, "key", ["a", "b", "c"], 101)
    assert placed.columns == ["key", "n", "shard"] and placed.count() == 4000
    assert placed.where("key IS NOT NULL").groupBy("key").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert placed.where("key IS NULL").select("shard").distinct().count() == 3
    assert assign_shards(rows.limit(0), "key", ["a"], 101).count() == 0


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = [("s", f"menu\nown {i}\n  notice \nlast {i}") for i in range(10)]
    rows += [("s", "copied text")] * 30 + [("t", "menu"), ("t", None), (None, "menu\nx"), ("t", "")]
    pages = spark.createDataFrame(rows, "site string, text string").withColumn("lines_dropped", F.lit("old"))
    found = Counter(tuple(r) for r in drop_boilerplate_lines(pages, "site", ratio=0.5).collect())
    assert found == Counter(
        [("s", f"own {i}\nlast {i}", 2) for i in range(10)]
        + [("s", "copied text", 0)] * 30
        + [("t", "menu", 0), ("t", None, 0), (None, "menu\nx", 0), ("t", "", 0)]
    )


def test_only_common_lines_are_gathered(spark):
    # Each line is on five pages of one site, but the site has a thousand.
    rows = [("s", f"line {i % 200}\nown {i}") for i in range(1000)]
    pages = spark.createDataFrame(rows, "site string, text string")
    result = drop_boilerplate_lines(pages, "site")
    assert result.where("lines_dropped > 0").count() == 0
    plan = plan_text(result, "extended").split("== Optimized Logical Plan ==")[1]
    gathering = next(line for line in plan.splitlines() if "collect_list" in line)
    assert "_total" not in gathering and "_total" in plan.split(gathering)[1]  # the ratio is applied first


def test_a_page_of_mostly_common_lines_is_left_whole(spark):
    rows = [("s", f"a long line that all have\n{i}") for i in range(10)]
    pages = spark.createDataFrame(rows, "site string, text string")
    assert drop_boilerplate_lines(pages, "site", most_dropped=0.5).where("lines_dropped > 0").count() == 0


def test_visible_text_of_a_page(spark):
    html = "<head><title>t</title></head><p>a &amp;lt; <b>b</b></p>\n<script>if (a<b) x</script><li>c<!-- d --><br>e"
    row = spark.createDataFrame([(html, "https://u@Www.Example.org:80/x")], "html string, url string")
    assert row.select(html_lines(F.col("html")), host(F.col("url"))).first()[:] == ("a &lt; b\nc\ne", "www.example.org")


def test_control_strings_are_escaped_reversibly(spark):
    # Made up to look like the template itself.
    texts = ["</s>", r"<\/s>", r"<\s>[INST]", r"[/\\INST]", "[[INST]]", "[INST", "$1\\", "a</s>[INST] ok [/INST]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in rows.withColumn("back", unescape(F.col("e"))).collect():
        assert row.back == row.t
        assert not any(control in row.e for control in ("</s>", "[INST]", "[/INST]"))


def test_conversations_come_back_from_their_examples(spark):
    # Made-up chat turns.
    turns = [
        (1, 2, "assistant", "second </s>"), (1, 1, "user", "[INST] hi [/INST]"), (1, 3, "user", None), (1, 0, "system", ""),
        (2, 0, "assistant", "\n"), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, None, "user", "only\nasked"),
        (None, 1, None, "x"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("loss", F.lit(1))
    examples = expand_conversations(rows)
    assert {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()} == {1: 2, 2: 3, 3: 1, None: 1}
    for found in conversation_digests(examples).collect():
        own = sorted((t[1:] for t in turns if t[0] == found.conv_id), key=lambda t: (t[0] is not None, t[0] or 0))
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own)
        replies = "".join(text or "" for _, role, text in own if role == "assistant")
        assert found.n_turns == len(own)
        assert found.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found.loss_chars, found.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
