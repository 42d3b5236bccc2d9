"""Turn a table of documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetcare.llm import benchmark, lines, near_duplicates, packing, toxicity
from fleetcare.llm.text import BENCHMARK, DOCUMENTS, read
from fleetcare.llm.tokens import default_tokenizer
from fleetcare.session import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled ones show to be toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_on_folds(spark, docs, sf_dir))


def remove_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line resembles, and documents with nothing else."""
    return lines.drop_lines(docs, lines.similar_lines(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    others = near_duplicates.group_near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a test item of 25 characters or more; shorter phrases occur in clean documents too."""
    items = read(spark, sf_dir, "benchmark", BENCHMARK).where(F.length("text") >= 25)
    leaks = benchmark.find_items(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_similar_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below `sf_dir`.

    Every stage is written as Parquet to the shared folder and read again, so a
    lost executor never costs more than the stage at hand.
    """
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents", DOCUMENTS)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
