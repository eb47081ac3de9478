"""From raw documents to packed training sequences, one operator after another.

``run(spark, tables_dir)`` applies the stages to the table ``documents``. Every stage
writes its result as Parquet to the shared workspace and the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import new_workspace
from airloom.llm import line_dedup, quality_classifier, quality_rules, simhash_dedup
from airloom.llm.queries import GOOD_SCORE, pack_documents

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return quality_rules.repetition_quality(docs).where("kept").select(*COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labelled ones finds good."""
    model = quality_classifier.learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_classifier.score_quality(docs, model).where(F.col("score") >= GOOD_SCORE).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that stand earlier in the corpus."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.keep_one_of_each_group(docs, shingle_words=3, max_distance=3).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every piece of the remaining documents, and where it stands in the training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_repetitive),
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``."""
    folder = new_workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
