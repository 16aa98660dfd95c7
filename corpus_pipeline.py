"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and works on all that the one before kept. All but the
last return documents with their columns unchanged. ``run`` stores each stage's rows in the shared
checkpoint folder, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import stored, table
from tidemark.llm.exact_dedup import without_duplicates
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.packing import packed
from tidemark.llm.quality import good_documents
from tidemark.llm.similar import without_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return without_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by similar word sequences."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", quality), ("exact copies", exact_copies), ("near copies", near_copies), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the layout of the packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
