"""Turns the documents table into a training mix, one stage after the other.

Each stage is a function of (spark, docs, folder). ``run`` writes every stage's
result as Parquet below the shared checkpoint folder and hands the files to the
next stage, so a lost executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.decontamination import clean_documents
from matchlake.llm.mixing import mixed_corpus
from matchlake.llm.near_duplicates import without_near_duplicates
from matchlake.llm.personal_data import masked
from matchlake.llm.quality import keep_good
from matchlake.session import run_folder
from matchlake.sources.landed import read_input


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the base limits or the learned rules reject."""
    return keep_good(docs, read_input(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return clean_documents(docs, read_input(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source to its target weight; a document taken twice has two rows."""
    return mixed_corpus(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the folder's ``documents``."""
    docs = read_input(spark, folder, "documents")
    target = run_folder(spark, "corpus")
    for n, (name, stage) in enumerate(STAGES):
        path = f"{target}/{n}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
