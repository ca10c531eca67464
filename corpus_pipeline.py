"""From raw documents to packed training sequences.

Documents are graded and poor ones go; lines that a source repeats are removed; one
document of each group of near copies stays; sources are mixed along a training
curriculum; and the result is tokenised and packed. Each stage is written as
Parquet before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.jobs import document_grades, read_table
from carelake.llm.line_dedup import drop_boilerplate_lines
from carelake.llm.mixing import mix_sources
from carelake.llm.packing import pack, tokenize
from carelake.llm.quality import grade_documents, train_grades
from carelake.llm.similarity_join import join_similar
from carelake.operators.dedupe import first_per_key
from carelake.session import run_dir


def copy_key() -> Column:
    """doc_id, or for a document without one a high number made from its text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def select_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely to be good, by a model of the rated ones."""
    model = train_grades(docs, document_grades(spark, sf_dir))
    return grade_documents(docs, model).where("selected").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that are on many documents of a source; no document goes.

    Near copies count as one document, so that what only they share is no such
    line. n_chars is that of the shorter text.
    """
    keyed = docs.withColumn("_key", copy_key())
    classes = join_similar(keyed.select(F.col("_key").alias("doc_id"), "text")).where("links > 0").distinct()
    grouped = keyed.join(classes.select(F.col("doc_id").alias("_key"), "class_id"), "_key", "left")
    # A document without near copies is its own group, and so are all equal texts without words.
    group = F.coalesce("class_id", F.xxhash64("text"))
    shorter = drop_boilerplate_lines(grouped.withColumn("_group", group), "source", group="_group")
    length = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", length.cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by doc_id, of each group of near copies.

    Of rows that repeat a doc_id one stays; documents without one come last.
    """
    keyed = docs.withColumn("_key", copy_key())
    copies = join_similar(keyed.select(F.col("_key").alias("doc_id"), "text")).where("class_id <> doc_id")
    firsts = keyed.join(copies.select(F.col("doc_id").alias("_key")), "_key", "left_anti")
    return first_per_key(firsts, ["_key"], [F.xxhash64("text")]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in training order; sources short of their weight come twice.

    Every document is used at least once. Adds position, the time of that use.
    """
    return mix_sources(docs, least=1.0, by_use=True).select(*docs.drop("position").columns, "position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 1024 tokens in training order, as rows of their pieces with token ids.

    The ids of a sequence are those of its rows by offset. Pieces are placed by their
    lengths; the ids, which are most of the data, are joined to the places afterwards.
    """
    keep = ["position", "_text"]
    pieces = tokenize(docs.withColumn("_text", F.xxhash64("text")), os.environ["TOKENIZER_DIR"], keep=keep)
    placed = pack(pieces.drop("ids"), position="position")
    keys = ["doc_id", "piece", *keep]
    tokens = pieces.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "ids")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    sequences = placed.join(tokens, same).select(*placed.drop("_text").columns, "ids")
    return sequences.repartitionByRange("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("quality classifier", select_good),
    ("line dedup", remove_repeated_lines),
    ("similarity join", keep_one_of_similar),
    ("source mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
