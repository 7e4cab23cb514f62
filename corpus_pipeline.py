"""Training corpus from raw documents: quality, repeated passages, near duplicates, benchmarks, tokens.

Each stage takes the documents that the one before it kept and returns those it keeps; the last
returns them as token ids. Between stages documents are written as Parquet to the shared
checkpoint folder, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe
from starmart.llm.decontamination import clean_documents
from starmart.llm.line_dedup import remove_repeated_passages
from starmart.llm.near_duplicates import one_of_each_group
from starmart.llm.quality import score_quality
from starmart.session import release_shuffles, scratch_dir
from starmart.sources.tables import read_source


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither junk nor toxic."""
    return score_quality(docs, read_source(spark, sf_dir, "labels")).where("good").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else are dropped."""
    cut = remove_repeated_passages(docs, min_words=50).where("removed_lines = 0 or trim(text) != ''")
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast("bigint")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return one_of_each_group(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten consecutive words of a benchmark item."""
    return clean_documents(docs, read_source(spark, sf_dir, "benchmark"), width=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.encode(docs, ranks, restore=True)
    restored = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", "tokens", restored.alias("restored"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder sf_dir."""
    docs = read_source(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        release_shuffles(spark)
    return docs
