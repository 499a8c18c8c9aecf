"""Packing of tokenized documents into sequences of a fixed length.

A document's ids are cut into full sequences; what is left of it, shorter than a sequence, is
packed with other rests by Karmarkar-Karp multiway differencing. That method joins the two most
unbalanced partial partitions so that the large windows of one meet the small windows of the
other, which leaves windows of nearly equal sums. If the largest exceeds a sequence, the rests
are partitioned anew into more windows.

Each task packs what it reads, a bounded number of rests at a time, so no ids are shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.word_codes import encode, load_tokenizer

RESTS = 1024  # packed together

SCHEMA = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of the sizes in each of so many windows, sums nearly equal.

    A partial partition is a list of (sum, tree of indexes) in falling order of sums, without
    its empty windows; its imbalance is the largest sum less the smallest."""
    spread = lambda p: p[0][0] - (p[-1][0] if len(p) == windows else 0)
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    if windows == 1:
        return [list(range(len(sizes)))]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, large = heapq.heappop(heap)
        _, _, small = heapq.heappop(heap)
        meet = max(0, len(large) + len(small) - windows)  # windows in which both have something
        joined = large[: len(large) - meet] + small[: len(small) - meet]
        for (a, x), (b, y) in zip(large[len(large) - meet :], reversed(small[len(small) - meet :]), strict=True):
            joined.append((a + b, (x, y)))
        joined.sort(key=lambda w: -w[0])
        heapq.heappush(heap, (-spread(joined), order, joined))
    return [_leaves(tree) for _, tree in heap[0][2]] if heap else []


def _leaves(tree) -> list[int]:
    found, left = [], [tree]
    while left:
        node = left.pop()
        if isinstance(node, tuple):
            left.extend(node)
        else:
            found.append(node)
    return sorted(found)


def pack_rests(sizes: list[int], length: int) -> list[list[int]]:
    """Near-equal windows of at most `length`, as few as the method finds."""
    total = sum(sizes)
    count = -(-total // length)
    while True:
        windows = differencing(sizes, count)
        largest = max((sum(sizes[i] for i in w) for w in windows), default=0)
        if largest <= length:
            return windows
        # The mean has to fall by what the largest window has too much.
        count = max(count + 1, -(-total // (total // count - (largest - length))) if total // count > largest - length else 0)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer, length: int) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 33
    rests: list[tuple] = []
    rows: list[tuple] = []

    def packed() -> list[tuple]:
        nonlocal sequence
        out = []
        for window in pack_rests([len(r[2]) // 4 for r in rests], length):
            offset = 0
            for i in window:
                out.append((*rests[i], sequence, offset))
                offset += len(rests[i][2]) // 4
            sequence += 1
        rests.clear()
        return out

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), SCHEMA.types, strict=True)],
                                          schema=SCHEMA)

    for batch in batches:
        for key, ids in encode(batch, tokenizer):
            tokens, full = len(ids) // 4, len(ids) // 4 // length * length
            for start in range(0, full, length):
                rows.append((key, start, ids[4 * start : 4 * (start + length)], tokens, sequence, 0))
                sequence += 1
            if full < tokens:
                rests.append((key, full, ids[4 * full :], tokens))
            if len(rests) == RESTS:
                rows += packed()
            if len(rows) >= RESTS:
                yield table(rows)
                rows = []
    rows += packed() if rests else []
    if rows:
        yield table(rows)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row for each piece of a document: id, start, ids, doc_tokens, sequence_id, offset.

    `ids` are the piece's token ids as little-endian unsigned 32-bit integers, `start` is how
    many of the document's ids come before it, and `offset` is its place in the sequence; pieces
    fill a sequence from 0 without gaps. Every id, the end id after each document included, lies
    in one piece. Null and empty texts consist of the end id. Sequence ids are unique, not
    consecutive; rows that repeat an id are packed as documents of their own."""
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    text = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return text.mapInArrow(lambda batches: _pack(batches, tokenizer, length), schema).withColumnRenamed("id", id_column)
