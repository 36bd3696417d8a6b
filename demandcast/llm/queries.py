"""Jobs over a folder of corpus tables: ``documents``, ``labels``, ``pages``,
``benchmark`` and ``conversations``. Each is ``job(spark, source_dir) -> DataFrame``
and covers all rows of its table.

Tokenizer files come from the folder in the environment variable ``TOKENIZER_DIR``,
read on the driver only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm import (
    jaccard_join, leaks, page_text, phrases, piece_sampling, quality_rules, repeated_spans, secret_scan, simhash,
    token_counts, toxicity,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def scan_document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, with those that only one source owns."""
    docs = table(spark, source_dir, "documents")
    return secret_scan.secret_digests(docs, secret_scan.scan(docs))


def extract_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(table(spark, source_dir, "pages"))


def sample_document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document, checked by decoding it."""
    return piece_sampling.sample_pieces(table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return quality_rules.judge(table(spark, source_dir, "documents"))


def group_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: shingles of four words, links
    at up to four differing bits."""
    return simhash.group_near_copies(table(spark, source_dir, "documents"), shingle_words=4, most_bits=4)


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return repeated_spans.remove_repeats(table(spark, source_dir, "documents"), length=50).drop("kept")


def score_document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score_toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return leaks.find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def mine_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_phrases(table(spark, source_dir, "documents"), least=100, longest=5, most=2000)


def join_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by four fifths of their five-word shingles or more."""
    return jaccard_join.join_similar(table(spark, source_dir, "documents"), words=5, percent=80)
