"""From raw documents to packed training sequences.

The stages run in order; each result is written as Parquet and read again as
the next stage's documents.

    python corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm import language, near_duplicates, packing, quality
from stockflow.llm.batches import bound_batches
from stockflow.runtime import job_dir
from stockflow.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    bound_batches(spark)
    return quality.keep_good(docs)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told, learned from the labelled ones among them."""
    bound_batches(spark)
    return language.keep_identified(docs, language.learn(docs.where(~language.held_out())))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate class."""
    bound_batches(spark)
    return near_duplicates.keep_one(spark, docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences."""
    bound_batches(spark)
    return packing.pack_texts(spark, docs)


STAGES = [
    ("good quality", good_quality),
    ("known language", known_language),
    ("without near duplicates", without_near_duplicates),
    ("packed", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the packed pieces of the documents that stay."""
    folder = job_dir(spark, "corpus_pipeline", fresh=True)
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).show()
