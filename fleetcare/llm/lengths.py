"""Exact token counts of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetcare.llm.text import DOCUMENTS, read, slices
from fleetcare.llm.tokens import default_tokenizer, encode


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """How many documents have each encoded length: (n_tokens, n_docs).

    Every task counts its own documents first, so the shuffle carries one row
    per length and task. NULL and empty texts have length 0; an empty table
    gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in slices(batches):
            found.update(len(encode(tokenizer, text)) // 4 for text in batch.column(0).to_pylist())
        yield pa.RecordBatch.from_pydict(
            {"n_tokens": pa.array(list(found), pa.int64()), "n_docs": pa.array(list(found.values()), pa.int64())})

    return (docs.select("text").mapInArrow(count, "n_tokens BIGINT, n_docs BIGINT")
            .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))


def length_report(histogram: DataFrame) -> DataFrame:
    """Answers for each length L of the histogram, taken as a context limit.

    * `docs_at_least`, `tokens_at_least`: documents of L tokens or more, and all their tokens
    * `truncated_tokens`: tokens that remain when every document is cut to L
    * `lost_tokens`: tokens that this cut drops
    * `quantile`: share of documents with at most L tokens

    The suffix sums run over one row per distinct length, never over documents.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (histogram
            .withColumns({"docs_at_least": F.sum("n_docs").over(longer), "tokens_at_least": F.sum(tokens).over(longer),
                          "all_docs": F.sum("n_docs").over(everything), "all_tokens": F.sum(tokens).over(everything)})
            .withColumn("lost_tokens", F.col("tokens_at_least") - F.col("n_tokens") * F.col("docs_at_least"))
            .select("n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
                    (F.col("all_tokens") - F.col("lost_tokens")).alias("truncated_tokens"), "lost_tokens",
                    ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("quantile")))


def tokens_within(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Tokens that remain of the corpus at any context limits, whether or not a document has that length."""
    limit = F.explode(F.array(*[F.lit(x).cast("bigint") for x in limits])).alias("context_limit")
    return (histogram.select("*", limit).groupBy("context_limit")
            .agg(F.sum(F.least("n_tokens", "context_limit") * F.col("n_docs")).alias("tokens"),
                 F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("n_docs")).otherwise(0)).alias("cut_docs")))


def length_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The length report of all documents."""
    return length_report(token_lengths(read(spark, root, "documents", DOCUMENTS), default_tokenizer()))
