"""Prepare a document corpus for training: five stages, each written before the next one reads it.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``folder`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm import byte_bpe, exact_dedup, mix_sources, near_dedup, toxicity
from kiln.llm.shared import settled
from kiln.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the toxicity network rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each identical text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, at most twice; every document stays."""
    return mix_sources.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit numbers."""
    return byte_bpe.encode_texts(docs, byte_bpe.rank_lines())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
