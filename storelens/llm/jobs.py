"""Ready-made jobs over a folder with the tables `documents` and `labels` as Parquet.

Each takes a session and the folder and returns a DataFrame with one row for each document, or
for each piece of one. Tokenizer files are looked up in the folder named by the environment
variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    chunk_dedup, exact_dedup, language_crf, near_dedup, packing, periodic_runs, quality_model, quality_rules, sharding, token_files, toxicity, unigram,
)
from storelens.llm.text import training_fold
from storelens.session import Scratch

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 4096
SHARDS = 24
COMPONENT_PERCENT = 85  # similarity from which documents are reported as near-duplicates
NEAR_COPY_PERCENT = 80  # similarity from which only one of two documents is kept for training
LEAST_TOXICITY = 0.5  # score from which a document counts as toxic
LEAST_QUALITY = 0.3  # score from which a document counts as good


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages that earlier documents hold, and how much is gone."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.length("text").alias("removed_chars"))
    kept = chunk_dedup.remove_repeated_passages(docs)
    return kept.withColumn("removed_chars", F.coalesce(F.col("removed_chars") - F.length("text"), F.lit(0)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of SEQUENCE_LENGTH."""
    pieces = packing.pack_documents(documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER), SEQUENCE_LENGTH)
    length = F.expr("octet_length(ids) div 4")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of each document."""
    return near_dedup.near_duplicates(documents(spark, data_dir), COMPONENT_PERCENT)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of each document."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, with a model learned from the other folds."""
    docs = documents(spark, data_dir)
    model = language_crf.fit_language_model(docs)
    found = language_crf.predict_languages(docs, model)
    return found.select("doc_id", (training_fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from the token files."""
    files = token_files.write_token_files(documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER), Scratch(spark, "token-files"))
    return token_files.read_documents(files)


def proportional_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document; shards hold equal numbers of rows."""
    shards = sharding.stratified_shards(documents(spark, data_dir), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, with a model learned from the other folds' labels."""
    docs = documents(spark, data_dir)
    model = quality_model.fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scores = quality_model.score_quality(docs, model)
    return scores.select("doc_id", (training_fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, their score and the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = unigram.encode_pieces(documents(spark, data_dir), model)
    return unigram.decode_pieces(encoded, model).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "log_score", "text")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the languages' references and verdict for each document."""
    return quality_rules.quality_verdicts(documents(spark, data_dir))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, the longest one, and digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = found.withColumn("best", best)
    start, length, period = -F.col("best.col2"), F.col("best.length"), -F.col("best.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, with a model learned from the other folds' labels."""
    docs = documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", (training_fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"))
