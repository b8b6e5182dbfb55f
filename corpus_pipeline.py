"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it left, and its result is written before the next one
starts, so a lost executor costs at most the stage that runs.  All stages but the last return documents with
their own columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.decontamination import remove_benchmark_text
from emporium.llm.line_dedup import remove_boilerplate
from emporium.llm.near_duplicates import drop_near_duplicates
from emporium.llm.packing import pack_documents
from emporium.llm.quality_rules import keep_good_documents
from emporium.llm.tables import read_table
from emporium.sources.lake import shared_folder


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that stand on many sites."""
    return _recounted(remove_boilerplate(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of the benchmark."""
    return _recounted(remove_benchmark_text(docs, read_table(spark, folder, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece, with its sequence and offset."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; results are kept in a new folder of the shared storage."""
    base = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{base}/{number}_{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
