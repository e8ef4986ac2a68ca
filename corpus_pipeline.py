"""From raw documents to packed training batches, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what is left of
``docs``; ``run`` writes every result as Parquet and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.benchmark_leaks import without_leaks
from tillstar.llm.length_packing import packed
from tillstar.llm.personal_data import mask_personal_data
from tillstar.llm.quality_rules import keep_good
from tillstar.llm.similar_documents import one_of_each_group
from tillstar.llm.storage import read_table, saved


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def privacy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal all texts into batches of similar length."""
    return packed(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("privacy", privacy),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
