"""Turn the documents table into a training mix.

Toxic documents go, then lines that repeat across documents, near copies,
documents that hold benchmark passages; what is left is mixed by source. Each
stage takes (spark, docs, data_dir) and all that its predecessor kept.

Documents that were blank from the start stay, null texts included, until near
copies are dropped, which leaves one row of each id. A document whose words all
stand in earlier documents is a copy and goes with its lines. Repeated rows are one
document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm import decontamination, line_dedup, mixing, near_duplicates, toxicity
from pmqc.llm.tables import read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the classifier, learned from ``labels``, doesn't reject."""
    return toxicity.without_toxic(docs, toxicity.labelled_documents(docs, read_table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line in the first document that has it, and the documents that have words left."""
    shorter = line_dedup.drop_repeated_lines(docs)
    return shorter.where((F.col("_n_dropped") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without benchmark passages."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is a written table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
