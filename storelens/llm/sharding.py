"""Shards that all have the corpus's mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's fractional rank says
how far down its source it stands, so sorting all rows by it interleaves the sources in
proportion, and equal cuts of that order are shards of equal counts and equal mixture.

Ranks are taken in buckets: rows are counted by bucket, the counts are summed up, and each
bucket's rows are ranked on their own. Buckets follow from hashes, so a source with a large part
of all rows is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.text import text_of
from storelens.session import Scratch

BUCKET_ROWS = 4096  # rows aimed at in a bucket of small tables
MOST_BUCKETS = 1 << 16  # of each source, and of the whole order


def _running_total(counts: DataFrame, keys: list[str], bucket: str, name: str) -> DataFrame:
    """Rows before each bucket, within `keys`."""
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(name, F.coalesce(F.sum("n").over(before), F.lit(0)))


def stratified_shards(docs: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id",
                      text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row for each document: id, size, text_crc32, shard, slot.

    `size` is the text's UTF-8 bytes plus 8 for the id. Shards differ by one row at most, and
    each source's share of a shard by about one row; slots number a shard's rows from 0 without
    gaps. A null source is a source of its own; rows equal in every column may swap places."""
    scratch = Scratch(docs.sparkSession, "shards")
    text = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                       text_of(text_column).alias("text"))
    rows = scratch.store(text.select(
        "id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"),
        (F.octet_length("text") + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "id", "text").alias("shuffled"),
    ), "rows")
    total = rows.count()
    bits = min(max(total // BUCKET_ROWS, 1), MOST_BUCKETS).bit_length()
    ties = ["shuffled", "id", "size", "text_crc32"]

    # The rank of each row within its source, in the order of the hash.
    rows = rows.withColumn("bucket", F.shiftrightunsigned("shuffled", 64 - bits))
    counts = rows.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    of_source = counts.groupBy("source").agg(F.sum("n").alias("of_source"))
    starts = _running_total(counts, ["source"], "bucket", "before").drop("n").join(of_source, "source")
    in_bucket = Window.partitionBy("source", "bucket").orderBy(*ties)
    ranked = (
        rows.withColumn("nth", F.row_number().over(in_bucket))
        .join(starts, ["source", "bucket"])
        .withColumn("place", (F.col("before") + F.col("nth") - 0.5) / F.col("of_source"))
        .select("id", "source", "size", "text_crc32", "shuffled", "place",
                F.floor(F.col("place") * (1 << bits)).alias("bucket"))
    )

    # The position of each row in the whole order, by fractional rank.
    starts = _running_total(ranked.groupBy("bucket").agg(F.count("*").alias("n")), [], "bucket", "before").drop("n")
    in_bucket = Window.partitionBy("bucket").orderBy("place", "source", *ties)
    position = F.col("before") + F.col("nth") - 1
    return (
        ranked.withColumn("nth", F.row_number().over(in_bucket))
        .join(starts, "bucket")
        .withColumn("position", position)
        .withColumn("shard", F.expr(f"int(position * {shards} div {max(total, 1)})"))
        .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))
    )
