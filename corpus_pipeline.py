"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the
columns of `documents`. The stages may be run one by one, with each result stored as Parquet and
read again as the next one's input, or all at once with `run`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import chunk_dedup, exact_dedup, jobs, near_dedup, packing, quality_model
from storelens.session import Scratch


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_model.drop_poor_documents(docs, model, jobs.LEAST_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each component of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs, jobs.NEAR_COPY_PERCENT)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that other documents hold already."""
    return chunk_dedup.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of equal length."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`, each result stored before the next stage."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = jobs.documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, data_dir), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
    return docs
