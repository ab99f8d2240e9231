"""Token counts of a corpus for every context limit, from one exact histogram of encoded lengths.

Documents are counted by encoded length, so the corpus shrinks to one row per
distinct length before anything is ordered. Suffix sums over that histogram then
say, for a context limit L: how many documents are longer, how many tokens the
corpus has, and how many remain when each document is cut to L tokens. Null and
empty texts have length 0 and count as documents without tokens.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.llm.batches import map_texts
from cuenca.llm.bpe import BroadcastText, codec_of, vocabulary_path
from cuenca.session import shared_dir

#: Lengths per block of the two-level suffix sums; no task sorts more than one block of lengths.
BLOCK = 4096


def _length(text: str, vocabulary: BroadcastText) -> tuple:
    return (len(codec_of(vocabulary).encode(text)) // 4,)


def encoded_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) of every document."""
    sent = BroadcastText(docs.sparkSession, vocabulary_path(vocabulary))
    return map_texts(docs, "n_tokens long", partial(_length, vocabulary=sent))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """(n_tokens, n_docs): how many documents have each encoded length."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """One row per distinct length, read as a context limit.

    context_limit; n_docs of exactly that length; n_longer documents that exceed
    it; tokens_longer their tokens; truncated_tokens of the corpus when every
    document is cut to the limit; total_tokens; share_fitting, the rank of the
    limit among document lengths, so the q-quantile is the least limit whose
    share_fitting reaches q. An empty histogram gives no rows.
    """
    shared_dir(histogram.sparkSession)
    # read twice below: without a checkpoint, every text would be encoded twice
    rows = histogram.checkpoint().select(
        "n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"), F.expr(f"n_tokens div {BLOCK}").alias("block")
    )
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("block_docs").over(whole).alias("total_docs"),
        F.sum("block_tokens").over(whole).alias("total_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    n_longer = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("later_docs")
    tokens_longer = F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("later_tokens")
    return (
        rows.join(blocks, "block")
        .select(F.col("n_tokens").alias("context_limit"), "n_docs", n_longer.alias("n_longer"), tokens_longer.alias("tokens_longer"), "total_docs", "total_tokens")
        .withColumn("truncated_tokens", F.expr("total_tokens - tokens_longer + n_longer * context_limit"))
        .withColumn("share_fitting", F.expr("(total_docs - n_longer) / total_docs"))
    )
