"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import Scratch

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def text_of(column: str) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def one_spaced(column: str) -> Column:
    """The text with each run of white space replaced by one blank."""
    return F.regexp_replace(text_of(column), SPACES, " ")


def words_of(column: str) -> Column:
    """The words of the text: its runs of anything but white space."""
    return F.array_remove(F.split(text_of(column), SPACES), "")


def let(value: Column, body) -> Column:
    """body(value) with `value` computed once for each row.

    Inside a lambda a column expression would be computed again for each element; a
    lambda's own variable isn't, so the value is bound to one."""
    return F.transform(F.array(value), body)[0]


def training_fold(id_column: str, folds: int = 5) -> Column:
    """Fold of a document by the CRC-32 of its id as text; fold 0 is held out of training."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def with_row_keys(docs: DataFrame, scratch: Scratch, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """The documents with a column `_key` that tells them apart, and each key's text once (_key, text).

    The key is the id. Rows that share an id have a hash of id and text instead, above all usual
    ids, so only rows that are equal in both have the same key; rows without an id have none."""
    repeated = docs.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("_again")).count().where("count > 1")
    repeated = scratch.store(repeated.select("_again"), "repeated-ids")  # its size decides how it is joined
    again = F.col("_again").isNotNull()
    key = F.when(again, F.xxhash64(id_column, text_column).bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)).otherwise(F.col(id_column).cast("long"))
    keyed = docs.join(repeated, F.col(id_column) == F.col("_again"), "left").withColumn("_key", key)
    texts = keyed.select("_key", F.col(text_column).cast("string").alias("text"), "_again")
    once = texts.where(~again).union(texts.where(again).dropDuplicates(["_key"])).drop("_again")
    return keyed.drop("_again"), once
