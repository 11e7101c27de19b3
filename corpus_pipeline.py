"""Turn raw documents into training data: token files of clean, distinct, well-mixed text.

Each stage takes the documents that the stage before it kept and the folder of
all tables.  Its result is written as Parquet and read again, so a stage that
fails is repeated from files and not from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.decontamination import drop_leaks
from clickmill.llm.near_duplicates import group_near_duplicates
from clickmill.llm.quality_classifier import score, train
from clickmill.llm.source_mixing import mix_sources
from clickmill.llm.token_files import read_token_files, write_token_files
from clickmill.llm.vocabulary import tokenizer_file
from clickmill.sources.workspace import stage_parquet, work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier gives a chance of at least one half."""
    weights = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, weights, into="quality_score").filter("quality_score >= 0.5").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    repeats = group_near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that no source dominates, in random order."""
    return mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mixed documents as token files, in random order, and list what they hold."""
    return read_token_files(write_token_files(docs, work_folder(spark, "training-tokens"), tokenizer_file()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns one row per document in the token files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_parquet(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
