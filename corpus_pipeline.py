"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base) and returns documents in the same columns,
the last one the packed pieces. What a stage returns is written before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.llm.decontamination import decontaminate
from gridcast.llm.line_dedup import without_repeated_lines
from gridcast.llm.near_duplicates import one_of_each
from gridcast.llm.packing import pack
from gridcast.llm.quality_rules import clean_documents
from gridcast.llm.text import stored, table
from gridcast.llm.tokens import tokenizer_json


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove failing lines, then documents that lose too much."""
    return clean_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave lines that many documents share in one of them."""
    return without_repeated_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut out passages of test items; drop documents made of them."""
    return decontaminate(docs, table(spark, base, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place what is left into training sequences."""
    return pack(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("line de-duplication", lines),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmarks),
    ("sequence packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = table(spark, base, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base), "stage")
    return docs
