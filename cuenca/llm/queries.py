"""Each operator applied to a whole table of a corpus folder, with production settings.

A job takes (spark, folder); the folder holds ``documents``, ``pages`` and
``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm import benchmark_leaks, bpe, compression, context_tree, lengths, mixing, secrets, shards, similarity, surrogates, urls

#: Key of the surrogates; anyone who runs the job on private data passes a secret of their own.
SURROGATE_KEY = "public-example-key"
#: (host, path, verdict)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compression ratios, counts and verdict of every document."""
    return compression.compression_quality(table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under context-tree weighting and under word counts."""
    return context_tree.score_texts(table(spark, folder, "documents"))


def token_totals_by_limit(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit would keep of the corpus, in documents and tokens."""
    found = lengths.encoded_lengths(table(spark, folder, "documents"))
    return lengths.totals_by_limit(lengths.length_histogram(found))


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = SURROGATE_KEY) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(table(spark, folder, "documents"), key)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for 8 shards of near equal bytes."""
    packed = shards.pack_shards(table(spark, folder, "documents"), 8)
    return packed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "n_tokens"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of what they decode to."""
    return bpe.round_trip_digests(table(spark, folder, "documents"))


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity group of every document."""
    return similarity.similar_components(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages"), rules)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes to bring all sources to their target weights."""
    return mixing.mix_sources(table(spark, folder, "documents"))
