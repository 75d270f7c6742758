"""Prepare a training corpus: from raw documents to token counts.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the
last return the columns of ``documents``, so stages can be run one by one, each
on what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kvtally.llm.byte_bpe import encode_documents
from kvtally.llm.language_mixture import documents_in_known_languages
from kvtally.llm.line_dedup import documents_without_repeats
from kvtally.llm.shingle_join import one_document_per_group
from kvtally.llm.source_mix import mixed_documents
from kvtally.session import run_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without letters go, as no language can be told for them."""
    return documents_in_known_languages(spark, docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that an earlier document has go, and documents that had no others."""
    return documents_without_repeats(spark, docs)


def single_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return one_document_per_group(spark, docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated or left out until their sources have their target sizes."""
    return mixed_documents(spark, docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as token ids of the vocabulary in ``TOKENIZER_DIR``."""
    return encode_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("line dedup", unrepeated_lines),
    ("near copies", single_copies),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
