"""The operators of this package applied to the tables of a data folder.

Every job takes (spark, root), where ``root`` holds one Parquet dataset per
table, and covers the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.hash_forest import nearest_neighbours
from carelake.llm.language_id import predict_languages, train_languages
from carelake.llm.language_model import score_documents
from carelake.llm.line_dedup import drop_boilerplate_lines, host, html_lines
from carelake.llm.metric_tree import highest_products
from carelake.llm.mixing import mix_sources
from carelake.llm.packing import pack, tokenize
from carelake.llm.quality import grade, grade_documents, train_grades
from carelake.llm.sharding import assign_shards
from carelake.llm.similarity_join import join_similar
from carelake.llm.token_alignment import align_vocabularies
from carelake.llm.vector_codes import compress_vectors
from carelake.session import run_dir

SHARDS = [f"shard-{n:03d}" for n in range(256)]


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often a training mix uses each document, and when."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken", "positions")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every tokenised document in sequences of 1024 tokens."""
    pieces = tokenize(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats."""
    pages = read_table(spark, root, "pages")
    pages = pages.select("page_id", host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    written = run_dir(spark, "page-text")  # the text is read several times, but taken out of the HTML once
    pages.write.parquet(written)
    return drop_boilerplate_lines(spark.read.parquet(written), "host")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return assign_shards(read_table(spark, root, "documents"), "doc_id", SHARDS)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth embedding."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), "vec_id", "embedding", every=20, nearest=20)


def highest_scoring_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The exact five highest products of every fiftieth embedding, in whole numbers."""
    return highest_products(read_table(spark, root, "embeddings"), "vec_id", "embedding", every=50, highest=5)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """doc_id and grade of the rated documents."""
    labels = read_table(spark, root, "labels")
    return labels.select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade"))


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to train on."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return grade_documents(documents, train_grades(documents, document_grades(spark, root))).drop("text")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, root, "documents"), held_out)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return join_similar(read_table(spark, root, "documents"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of every document in two vocabularies align."""
    return align_vocabularies(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The four-byte code of every embedding, its error, and the total error of its label."""
    embeddings = read_table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = compress_vectors(embeddings, "vec_id", "embedding")
    written = run_dir(spark, "vector-codes")
    coded.write.parquet(written)
    coded = spark.read.parquet(written)
    totals = run_dir(spark, "vector-codes")  # written, so that Spark knows its size and need not shuffle for a small table
    coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).write.parquet(totals)
    joined = coded.join(spark.read.parquet(totals), F.col("label").eqNullSafe(F.col("_label")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.hex("code")).alias("code")
    return joined.select("vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    languages = train_languages(documents.where(~F.col("held_out")))
    return predict_languages(documents.select("doc_id", "held_out", "text"), languages)
