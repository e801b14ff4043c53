"""From raw documents to tokens for training a language model.

Each stage takes (spark, docs, data folder) and works on all documents that the one
before kept. The last turns the texts into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.llm import byte_bpe, line_crf
from marketsignals.llm.decontaminate import without_leaks
from marketsignals.llm.jobs import read, train_on_labels
from marketsignals.llm.simhash import one_of_each
from marketsignals.llm.window_dedup import cleaned
from marketsignals.session import settled


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the model fitted to the folder's labels finds good."""
    return docs.where(line_crf.quality(F.col("text"), train_on_labels(spark, sf_dir)) >= line_crf.GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return cleaned(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without passages of the folder's benchmark."""
    return without_leaks(docs, read(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    to_ids, to_bytes = byte_bpe.codec(spark, byte_bpe.rank_file())
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", "text", to_ids("text").alias("ids")) \
        .select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (to_bytes("ids") == text).alias("decodes"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark passages", clean_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
