"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, and its result is written before the next
begins. A lost executor therefore repeats part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm.benchmarks import decontaminated
from gaugeflow.llm.near_duplicates import one_of_each
from gaugeflow.llm.packing import packed_documents
from gaugeflow.llm.passages import without_repeats
from gaugeflow.llm.quality import good_documents
from gaugeflow.session import checkpoint_dir


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the labels in the folder, takes for good ones."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that an earlier document has too."""
    return without_repeats(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables. Results of stages lie beside the checkpoints."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
