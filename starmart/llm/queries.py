"""The text operators applied to whole tables of a folder, with the settings used in production.

Each function takes the session and the folder that holds documents.parquet and its companions.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, token_counts
from starmart.llm.decontamination import contaminated_documents
from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.fingerprints import fingerprint_documents
from starmart.llm.language_model import score_texts
from starmart.llm.licenses import scan_licenses
from starmart.llm.line_dedup import remove_repeated_passages
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.quality import score_quality
from starmart.llm.url_filter import judge_urls
from starmart.sources.tables import read_source

MODEL_TOKENS = 1024
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def _joined(numbers: Column) -> Column:
    return F.concat_ws(",", numbers.cast("array<string>"))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a model that has not seen a tenth of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    scored = score_texts(read_source(spark, source_dir, "documents"), ~held_out, ranks)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that stand in passages of ten words of a benchmark item."""
    found = contaminated_documents(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), _sha256(_joined(F.col("items"))).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's own evidence of quality, that of its source and language, and the verdict."""
    scored = score_quality(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))
    return scored.select("doc_id", "evidence", "host_good", "path_good", "score", "good")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages of fifty words or more that an earlier document has."""
    return remove_repeated_passages(read_source(spark, source_dir, "documents"), min_words=50).select("doc_id", "text", "removed_lines")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return scan_licenses(read_source(spark, source_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word", F.col("phrase_labels").alias("base_labels"), "labels", "score"
    )


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.encode(read_source(spark, source_dir, "documents").select("doc_id", "text"), ranks, restore=True)
    return decoded.select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), _sha256(_joined(F.col("tokens"))).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's window."""
    tokenizer = token_counts.read_tokenizer(_tokenizer_file("byte_bpe_50k.json"))
    counted = token_counts.count_tokens(read_source(spark, source_dir, "documents"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > MODEL_TOKENS)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep every page, by its URL."""
    return judge_urls(read_source(spark, source_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words."""
    return near_duplicate_groups(read_source(spark, source_dir, "documents"), width=2, percent=80).drop("text_key", "group")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, and their likeness."""
    found = fingerprint_documents(read_source(spark, source_dir, "documents"))
    text = lambda signatures: F.concat_ws(" ", F.col(signatures).cast("array<string>"))
    return found.select(
        "doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"), text("signatures").alias("fingerprint"), text("edited_signatures").alias("edited_fingerprint"), "near_edited", "near_next"
    )


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    return exact_duplicates(read_source(spark, source_dir, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


# Reference SQL (DuckDB, over the tables as views) stating what exact_duplicate_groups returns.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
