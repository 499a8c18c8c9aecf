"""Runs of words that repeat with a fixed period, found by internal pattern matching.

A run of period q holds each of its blocks again q words further on. So for each power of two,
blocks of that many words are taken at regular places, and their other occurrences are looked up in
the window in which the next one has to be. Occurrences of a text's blocks are neighbours in its
suffix array; a wavelet tree over the array finds the first one behind a given place. Where a block
is periodic itself, its occurrences are a progression and are taken all at once.

Each occurrence gives a candidate period, which is extended as far as the words agree. Many
documents are searched together, with a mark of its own between any two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12  # in a run
TOGETHER = 200_000  # words that are searched at once, about; a longer text is searched alone
SMALLEST_BLOCK = 4


class SuffixOrder:
    """Places of a sequence in the order of what follows them.

    ranks[k] has for each place the rank of the 2**k items from there; equal ones share the first
    rank of their group. The last item must occur once only."""

    def __init__(self, items: np.ndarray, longest: int):
        """`longest` is the length that no two equal stretches reach."""
        n = len(items)
        self.order = np.argsort(items, kind="stable")
        bounds = np.flatnonzero(np.diff(items[self.order], prepend=-1))
        starts = np.repeat(bounds, np.diff(np.append(bounds, n)))
        self.ranks = [np.empty(n, np.int64)]
        self.ranks[0][self.order] = starts
        width = 1
        while width < longest:
            again = np.append(starts[1:] == starts[:-1], False)
            open_ = np.flatnonzero(again | np.append(False, again[:-1]))
            if not len(open_):
                break
            places = self.order[open_]
            behind = self.ranks[-1][np.minimum(places + width, n - 1)]
            keys = starts[open_] * n + behind
            within = np.argsort(keys, kind="stable")
            places, keys = places[within], keys[within]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            starts = starts.copy()
            starts[open_] = np.repeat(open_[first], np.diff(np.append(first, len(keys))))
            self.order[open_] = places
            self.ranks.append(self.ranks[-1].copy())
            self.ranks[-1][places] = starts[open_]
            width *= 2

    def agree_forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items are equal from each pair of different places on."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            length += (self.ranks[k][a + length] == self.ranks[k][b + length]) << k
        return length

    def agree_backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items are equal before each pair of different places."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = a - length - (1 << k), b - length - (1 << k)
            length += ((np.minimum(x, y) >= 0) & (self.ranks[k][np.maximum(x, 0)] == self.ranks[k][np.maximum(y, 0)])) << k
        return length


class WaveletTree:
    """Finds the smallest number at or above a bound in any stretch of an array of 0 to n-1.

    One level for each bit, highest first: the numbers with a 0 there go before those with a 1."""

    def __init__(self, numbers: np.ndarray):
        self.n = len(numbers)
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(max(self.n - 1, 1).bit_length() - 1, -1, -1):
            zero = (numbers >> bit) & 1 == 0
            before = np.concatenate(([0], np.cumsum(zero)))
            self.levels.append((bit, before, int(before[-1])))
            numbers = np.concatenate((numbers[zero], numbers[~zero]))

    def successors(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each query the smallest number >= bound in [low, high); n if there is none."""
        a, b, smaller = low, high, np.zeros(len(low), np.int64)
        for bit, before, zeros in self.levels:
            one, za, zb = (bound >> bit) & 1 == 1, before[a], before[b]
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros + a - za, za), np.where(one, zeros + b - zb, zb)
        found = np.full(len(low), self.n)
        some = np.flatnonzero((smaller < high - low) & (bound < self.n))
        a, b, rank, number = low[some], high[some], smaller[some], np.zeros(len(some), np.int64)
        for bit, before, zeros in self.levels:
            za, zb = before[a], before[b]
            one = rank >= zb - za
            rank = rank - np.where(one, zb - za, 0)
            a, b = np.where(one, zeros + a - za, za), np.where(one, zeros + b - zb, zb)
            number |= one.astype(np.int64) << bit
        found[some] = number
        return found


def _occurrences(suffixes: SuffixOrder, tree: WaveletTree, level: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, distances) of blocks of 2**level items that occur again `first` to `last` items on."""
    block, ranks = 1 << level, suffixes.ranks[level]
    sizes = np.bincount(ranks, minlength=len(ranks))
    at = np.arange(0, len(ranks), block // 2)
    at = at[sizes[ranks[at]] > 1]
    low = ranks[at]
    high, bound = low + sizes[low], at + first
    places, distances = [], []
    found = tree.successors(low, high, bound)
    while True:
        near = found <= np.minimum(at + last, tree.n - 1)
        at, low, high, found = at[near], low[near], high[near], found[near]
        if not len(at):
            break
        follower = tree.successors(low, high, found + 1)
        step = follower - found
        periodic = np.flatnonzero((step <= block // 2) & (follower < tree.n))
        count = np.ones(len(at), np.int64)
        agree = suffixes.agree_forward(found[periodic], follower[periodic])
        steps = (agree + step[periodic] - block) // step[periodic]
        count[periodic] += np.minimum(steps, (at + last - found)[periodic] // step[periodic])
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        places.append(np.repeat(at, count))
        distances.append(np.repeat(found - at, count) + nth * np.repeat(step, count))
        jumped = np.flatnonzero(count > 1)
        found = follower
        found[jumped] = tree.successors(low[jumped], high[jumped], (places[-1] + distances[-1])[np.cumsum(count)[jumped] - 1] + 1)
    return np.concatenate([np.empty(0, np.int64), *places]), np.concatenate([np.empty(0, np.int64), *distances])


def runs(items: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows (start, length, period) in order.

    A run has its smallest period, is at least LEAST_WORDS long and twice its period, and can't be
    extended. `items` are numbers from 0, the last of which occurs once; texts in it are at most
    `longest` items long and end with an item that occurs nowhere else."""
    suffixes = SuffixOrder(items, longest)
    tree, found, level = WaveletTree(suffixes.order), [np.empty((0, 3), np.int64)], SMALLEST_BLOCK.bit_length() - 1
    first = 1
    while level < len(suffixes.ranks) and 2 * first <= longest:
        # A block lies in every stretch of 1.5 blocks; a run is that much longer than its period.
        last = 3 * (1 << level) - 2
        at, period = _occurrences(suffixes, tree, level, first, last)
        before = suffixes.agree_backward(at, at + period)
        length = before + suffixes.agree_forward(at, at + period) + period
        whole = length >= np.maximum(2 * period, LEAST_WORDS)
        found.append(np.stack([at - before, length, period], axis=1)[whole])
        first, level = last + 1, level + 1
    rows = np.concatenate(found)
    rows = rows[np.lexsort(rows.T[::-1])]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[new]  # of the periods of one stretch the smallest


def _search(texts: list[list[bytes]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its runs, and whether each word stays when runs are reduced to one period."""
    numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
    lengths = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(lengths)
    items = np.empty(ends[-1], np.int64)
    for words, end in zip(texts, ends.tolist(), strict=True):
        items[end - len(words) - 1 : end - 1] = [numbers[w] for w in words]
    items[ends - 1] = len(numbers) + np.arange(len(texts))
    rows = runs(items, int(lengths.max()))
    change = np.bincount(rows[:, 0] + rows[:, 2], minlength=len(items) + 1) - np.bincount(rows[:, :2].sum(axis=1), minlength=len(items) + 1)
    stays = np.cumsum(change) == 0
    bounds = np.searchsorted(rows[:, 0], np.append(0, ends))
    found = []
    for text, end in enumerate(ends.tolist()):
        start = end - lengths[text]
        found.append((rows[bounds[text] : bounds[text + 1]] - [start, 0, 0], stays[start : end - 1]))
    return found


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and collapsed text for each row of (id, text)."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for row in range(batch.num_rows):
            words = (batch.column(1)[row].as_py() or "").encode().split()
            texts.append(words)
            size += len(words)
            if size >= TOGETHER or row == batch.num_rows - 1:
                found = _search(texts)
                counts = [len(rows) for rows, _ in found]
                rows = np.concatenate([rows for rows, _ in found])
                spans = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["start", "length", "period"])
                collapsed = [b" ".join(words if not n else compress(words, stays)).decode()
                             for words, n, (_, stays) in zip(texts, counts, found, strict=True)]
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), spans)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), lists, pa.array(collapsed, pa.string())],
                                                 names=["id", "runs", "collapsed"])
                texts, start, size = [], row + 1, 0


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of the documents: id, runs, collapsed.

    `runs` are (start, length, period) in words, numbered from 0, of all stretches that repeat with
    a period and can't be extended, at least LEAST_WORDS and two periods long. `collapsed` are the
    text's words, joined by one blank, without those that lie in a run behind its first period.
    Null and empty texts have no runs. Rows are taken one by one, so ids may be null or repeat. A
    task's memory grows with its longest text, by some 300 bytes for each word."""
    text = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {dict(text.dtypes)['id']}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return text.mapInArrow(_found, schema).withColumnRenamed("id", id_column)
