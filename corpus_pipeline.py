"""Prepares a folder's documents for training: clean, deduplicated, free of benchmarks, encoded.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and works on all
that the one before it kept; every step but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm import bpe, decontaminate, line_dedup, simhash, toxicity
from ferryline.llm.rows import packed, shared_folder, stored, table, unpacked, written
from ferryline.llm.vocabulary import read_vocabulary
from ferryline.operators.joins import join_small

DROPPED_BROADCAST_ROWS = 1_000_000


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that a model of the labelled ones finds toxic."""
    model = toxicity.learn(docs, table(spark, tables_dir, "labels"))
    scored = toxicity.toxic_passages(docs, model)
    return scored.where(F.col("toxicity") < toxicity.TOXIC_FROM).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the lines that a source repeats on many of its documents; every document stays."""
    cleaned = line_dedup.drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, so of rows that repeat an id, or have
    none, each is judged by its text.  A row with an id is kept before one without.
    """
    rows = written(packed(docs, number=F.monotonically_increasing_id()))
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "number")
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), F.col("row.text").alias("text")), shingle=4, max_bits=4)
    dropped = stored(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id.number"))
    return unpacked(join_small(rows, dropped, ["number"], "left_anti", DROPPED_BROADCAST_ROWS), docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that hold ten consecutive words of a benchmark item."""
    found = decontaminate.find_items(docs, table(spark, tables_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text that they decode to."""
    encoded = bpe.encode_texts(docs, read_vocabulary())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("simhash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("bpe encoding", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is a Parquet table in the shared folder."""
    docs, folder = table(spark, tables_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
