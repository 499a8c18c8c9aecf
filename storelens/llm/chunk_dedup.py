"""Removal of passages that other documents hold already, by content-defined chunks.

A gear hash rolls over the last bytes of the text, and a chunk ends after a word where the hash
is the largest among its neighbours. Chunk ends thus depend on the words around them only: text
inserted before a passage doesn't shift the chunks inside it. Chunks with equal digests are
copies; the document with the smallest id keeps them. Where enough words or characters in a row
are copies, they are cut out of the other documents.

Long stretches without white space, as in Chinese, Japanese or Thai, are first divided into pieces
of a few characters in the same way, which then count as words. Where a text repeats the same few
words, hashes are equal; chunks then end at every so many of the largest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.text import text_of, with_row_keys
from storelens.session import Scratch

REACH = 3  # words on either side that a chunk's end has to exceed
LONG_STRETCH = 24  # bytes without white space from which characters are told apart
MIN_WORDS, MIN_CHARACTERS = 15, 150  # of either, so many in a row have to be copies to be removed
COMMON = 10_000  # a chunk is common if it makes up more than one in so many

_GEAR = np.random.default_rng(11).integers(1 << 32, size=256, dtype=np.uint32)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def gear_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes up to each place: each byte's gear value, shifted by its distance."""
    hashes = _GEAR[text]
    for width in (1, 2, 4, 8):
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint32(width))
    return hashes


def peaks(values: np.ndarray, reach: int) -> np.ndarray:
    """Whether each value is the largest among `reach` neighbours on either side.

    Of equal ones the first is, and then any that lies a whole neighbourhood behind the last peak."""
    padded = np.zeros(len(values) + 2 * reach, np.int64)
    padded[reach : reach + len(values)] = values
    own, first, largest = padded[reach : reach + len(values)], np.ones(len(values), bool), np.ones(len(values), bool)
    for k in range(1, reach + 1):
        before, behind = padded[reach - k : len(padded) - reach - k], padded[reach + k : len(values) + reach + k]
        first &= (own > before) & (own >= behind)
        largest &= (own >= before) & (own >= behind)
    equal = np.flatnonzero(largest & ~first)
    if len(equal):
        found, last = np.flatnonzero(first), -1
        before = np.append(-1, found)[np.searchsorted(found, equal)]
        for at, peak in zip(equal.tolist(), before.tolist(), strict=True):
            if at - max(last, peak) > 2 * reach:
                first[at], last = True, at
    return first


def chunk_starts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte of each word, numbers of the words that start a chunk)."""
    space = _IS_SPACE[text]
    before = np.concatenate(([True], space[:-1]))
    words = np.flatnonzero(~space & before)
    ends = np.flatnonzero(space & ~before)
    if not len(words):
        return words, words
    if len(ends) < len(words):
        ends = np.append(ends, len(text))
    hashes = gear_hashes(text)
    cuts = []
    for i in np.flatnonzero(ends - words > LONG_STRETCH).tolist():
        characters = words[i] + 1 + np.flatnonzero((text[words[i] + 1 : ends[i]] & 0xC0) != 0x80)
        cuts.append(characters[peaks(hashes[characters - 1], 1)])
    if cuts:
        words, ends = (np.sort(np.concatenate((x, *cuts))) for x in (words, ends))
    return words, np.unique(np.concatenate(([0], np.flatnonzero(peaks(hashes[ends - 1], REACH)[:-1]) + 1)))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of each text; places are counted in characters."""
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in range(7)]
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            raw = (text.as_py() or "").encode()
            data = np.frombuffer(raw, np.uint8)
            words, first = chunk_starts(data) if raw else (data, data)
            if key is None or not len(words):
                continue
            starts = words[first]
            ends = np.append(starts[1:], len(raw))
            digests = np.array([xxhash.xxh3_64_intdigest(raw[a:b].rstrip(b" \t\n\v\f\r")) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.uint64)
            again = np.ones(len(starts), bool)
            again[np.unique(digests, return_index=True)[1]] = False
            place = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            for column, values in zip(columns, (
                np.full(len(starts), key, np.int64), np.arange(len(starts), dtype=np.int32), place[starts].astype(np.int32),
                place[ends].astype(np.int32), np.diff(np.append(first, len(words))).astype(np.int32),
                digests.view(np.int64), again,
            ), strict=True):
                column.append(values)
        if columns[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                             names=["id", "nth", "start", "end", "words", "digest", "again"])


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document with passages that are copies: id, passages.

    `passages` are (start, end) in characters, in order: runs of at least MIN_WORDS words or
    MIN_CHARACTERS characters whose chunks occur in a document with a smaller id, or earlier in this one.
    Ids are unique; null ids have no passages."""
    scratch = Scratch(docs.sparkSession, "chunk-dedup")
    text = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "id long, nth int, start int, end int, words int, digest long, again boolean"
    chunks = scratch.store(text.mapInArrow(_chunks, schema), "chunks")
    repeated = chunks.groupBy("digest").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    repeated = scratch.store(repeated, "repeated")
    # Fewer than COMMON digests can have over one COMMONth of all chunks each. They are sent to every
    # task, so that the rows of none have to meet in one.
    common = F.broadcast(repeated.where(F.col("n") * COMMON > chunks.count()).select("digest", "first"))
    others = chunks.join(common, "digest", "left_anti").join(repeated.select("digest", "first"), "digest")
    copies = chunks.join(common, "digest").union(others).where("again or id <> first")

    # Copies next to each other have the same difference of chunk number and rank.
    in_order = Window.partitionBy("id").orderBy("nth")
    runs = copies.withColumn("run", F.col("nth") - F.row_number().over(in_order)).groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words")
    )
    long_runs = runs.where((F.col("words") >= MIN_WORDS) | (F.col("end") - F.col("start") >= MIN_CHARACTERS))
    passages = long_runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"))
    found = scratch.store(passages, "passages")
    scratch.drop("chunks", "repeated")
    return found.withColumnRenamed("id", id_column)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents and columns, with repeated passages cut out of the text.

    A document that consists of copies keeps its row and whatever isn't a copy. Rows that share an
    id but not the text are different documents, those that repeat both are one. Rows without an id
    stay as they are, and so do null texts."""
    keyed, texts = with_row_keys(docs, Scratch(docs.sparkSession, "cut-passages"), id_column, text_column)
    passages = repeated_passages(texts, "_key")
    passages = passages.select(F.col("_key").alias("_changed"), F.col("passages").alias("_passages"))
    kept_from = F.concat(F.array(F.lit(0)), F.col("_passages.end"))
    kept_to = F.concat(F.col("_passages.start"), F.array(F.length(text_of(text_column))))
    parts = F.zip_with(kept_from, kept_to, lambda a, b: F.substring(F.col(text_column), a + 1, b - a))
    text = F.when(F.col("_passages").isNull(), F.col(text_column)).otherwise(F.array_join(parts, ""))
    changed = keyed.join(passages, F.col("_key") == F.col("_changed"), "left")
    return changed.withColumn(text_column, text).select(*(F.col(f"`{c}`") for c in docs.columns))
