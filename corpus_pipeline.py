"""Cleaning a corpus for language-model training, from raw documents to token ids.

``STAGES`` lists the steps in order. Each takes the documents that the step before it
has kept and returns those it keeps itself, with the columns of ``documents``; the last
returns pieces. Documents without an id get one from their text and source, so that no
stage loses or overlooks them. ``run`` writes every step's result to the shared checkpoint folder and
reads it again, so a lost executor costs at most the step at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import leaks, piece_sampling, quality_rules, secret_scan, simhash
from demandcast.llm.queries import table, tokenizer_file
from demandcast.session import checkpoint_dir


def with_ids(docs: DataFrame) -> DataFrame:
    """Fill null ids with numbers from 2^62 on, which sort after the usual ones."""
    own = F.xxhash64("text", "source").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce("doc_id", own))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    docs = with_ids(docs)
    kept = quality_rules.judge(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies, and one row of it."""
    docs = with_ids(docs)
    groups = simhash.group_near_copies(docs, shingle_words=4, most_bits=4)
    first = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    docs = with_ids(docs)
    found = leaks.find_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live credentials by a mark; every document stays."""
    docs = with_ids(docs)
    return secret_scan.mask_secrets(docs, secret_scan.scan(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as sampled SentencePiece ids."""
    return piece_sampling.sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
