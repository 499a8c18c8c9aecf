"""Exact deduplication by merging sorted runs of digests along a tree.

Documents are dealt into runs by their id. Each run holds one entry for each distinct text:
its digest, the smallest id and the number of copies. In each round, FAN_IN neighbouring runs
merge into one, until one run is left. A text that makes up a large part of the corpus is thus
reduced to one entry in every run before its runs meet, and on the way back its rows look up
their run's entry, so no task ever holds all of its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import one_spaced
from storelens.session import Scratch

RUNS = 256  # runs at the leaves of the tree
FAN_IN = 16  # runs that merge into one in each round

# Entries merge only if digest, length and a second, independent hash of their texts agree.
TEXT = ["digest", "n_bytes", "check"]


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, leaf run and digests of each document's text, white space runs as one blank."""
    text = docs.select(F.col(id_column).alias("id"), one_spaced(text_column).alias("text"))
    return text.select(
        "id",
        F.pmod(F.xxhash64("id"), F.lit(RUNS)).cast("int").alias("run"),
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("check"),
    )


def merge_runs(entries: DataFrame) -> DataFrame:
    """One round: FAN_IN neighbouring runs become one that keeps each text's smallest id.

    The smallest id is part of a struct, for which Spark aggregates by sorting: every task
    writes its run in the order of the digests and merges the runs that it receives."""
    return (
        entries.groupBy(F.floor(F.col("run") / FAN_IN).cast("int").alias("run"), *TEXT)
        .agg(F.min("keeper").alias("keeper"), F.sum("copies").alias("copies"))
    )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: id, keep_id, group_size, kept, text_sha256.

    Documents are equal if their texts are, once each run of white space counts as one blank;
    of equal ones the smallest id is kept. Null ids sort last and are kept only among
    themselves; rows that repeat an id and its text are kept or dropped together."""
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    digests = scratch.store(text_digests(docs, id_column, text_column), "digests")

    leaves = digests.groupBy("run", *TEXT).agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id")).alias("keeper"), F.count("*").alias("copies")
    )
    merged, runs = leaves, RUNS
    while runs > 1:
        merged, runs = merge_runs(merged), runs // FAN_IN
    repeated = merged.where("copies > 1").select(*TEXT, "keeper", "copies")

    kept = leaves.select("run", *TEXT).join(repeated, TEXT)
    keep_id = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keeper.id"))
    return digests.join(kept, ["run", *TEXT], "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that `exact_duplicates` keeps, with all their columns.

    Rows are dropped by id and text together: others may share the id, or have none either."""
    dropped = exact_duplicates(docs, id_column, text_column).where("not kept")
    dropped = dropped.select(F.col(id_column).alias("_dropped"), F.col("text_sha256").alias("_dropped_text")).distinct()
    digest = F.sha2(one_spaced(text_column).cast("binary"), 256)
    same = F.col(id_column).eqNullSafe(F.col("_dropped")) & (F.col("_text_sha256") == F.col("_dropped_text"))
    return docs.withColumn("_text_sha256", digest).join(dropped, same, "left_anti").drop("_text_sha256")
