"""The corpus pipeline: from raw documents to a mixed, tokenized training set.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import jaccard_join, mixing, pieces, quality_classifier, quality_rules, tables
from sparktally.session import new_work_dir


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    return quality_rules.drop_repetitive(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier does not take for good text."""
    model = quality_classifier.train(docs, tables.read(spark, folder, "labels"))
    return quality_classifier.drop_low_quality(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of every near-duplicate group."""
    return jaccard_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to two passes; none is lost."""
    row = tables.free_name(docs, "row")
    return mixing.mix_sources(docs.select("source", "doc_id", "text", F.struct(*docs.columns).alias(row))).select(f"{row}.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every text into piece ids."""
    return pieces.encode(docs, pieces.read_model()).select("doc_id", "pieces", "n_pieces")


STAGES = [
    ("quality_rules", drop_repetitive),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixture", mix),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs, work = tables.read(spark, folder, "documents"), new_work_dir(spark, "pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return STAGES[-1][1](spark, docs, folder)
