"""Prepare a document corpus for training: filter, deduplicate, decontaminate, pseudonymize, encode.

Every stage takes (spark, docs, folder) and works on all documents that the stage
before it kept; its result is written as Parquet and read again, so a later stage
never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm import benchmark_leaks, bpe, compression, similarity, surrogates
from cuenca.llm.queries import SURROGATE_KEY, table
from cuenca.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return compression.drop_low_quality(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies: texts that share 80 % of their five-word shingles."""
    return similarity.drop_similar(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return benchmark_leaks.drop_leaks(docs, table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data; n_chars follows the new text."""
    replaced = surrogates.replace_personal_data(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every remaining document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the last stage's table."""
    docs, out = table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
