"""Encoding with a SentencePiece vocabulary as a unigram model, and decoding.

Of all ways to write a text with the vocabulary's pieces, the one with the highest sum of log
scores is chosen (Viterbi). The pieces lie in a double-array trie, which is walked from every
byte of many words at once. Blanks become the marker U+2581, one precedes the text, and
characters without a piece are written as bytes, so decoding gives back every text exactly.
Markers only stand at the start of pieces. The best pieces of a text are therefore those of its
words one by one, each with all the blanks before it.

A vocabulary that was made by merging holds ranks instead of probabilities. By Zipf's law the
piece of rank r then counts as 1 / (r + RANK_OFFSET) of the total.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.word_codes import WordCodes

MARKER = "▁".encode()
RANK_OFFSET = 10
BYTE_PENALTY = 10.0  # by which a byte scores less than the rarest piece
CACHED_WORDS = 250_000  # words whose pieces a worker keeps; about 100 MB
SPACED_WORD = re.compile(rb" ( *[^ ]*)")  # a word with the blanks before it, but for the first


class DoubleArray:
    """A trie in two arrays: the child of node n for byte b is base[n] + b + 1 if check says so."""

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for word, value in words.items():
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        # A node's children get a stretch of their own, and only children fill its gaps.
        spans = [max(c) - min(c) + 1 if len(c) > 1 else len(c) for c in children]
        size = 257 + sum(spans) + 257  # room for a walk to look past either end
        self.base, self.check, self.value = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
        taken, gap, top, left = bytearray(size), 257, 257, [(0, 0)]
        while left:
            node, at = left.pop()
            self.value[at] = values[node]
            if not children[node]:
                continue
            if spans[node] > 1:
                base, top = top - min(children[node]) - 1, top + spans[node]
            else:
                while taken[gap]:
                    gap += 1
                base, top = gap - min(children[node]) - 1, max(top, gap + 1)
            self.base[at] = base
            for byte, child in children[node].items():
                taken[base + byte + 1] = 1
                self.check[base + byte + 1] = at
                left.append((child, base + byte + 1))

    def matches(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """(starts, length, values) of all words that occur in the text, by length."""
        starts, nodes, length = np.arange(len(text)), np.zeros(len(text), np.int32), 0
        while len(starts):
            nexts = self.base[nodes] + text[starts + length] + 1
            alive = self.check[nexts] == nodes
            starts, nodes, length = starts[alive], nexts[alive], length + 1
            ends = self.value[nodes] >= 0
            yield starts[ends], length, self.value[nodes[ends]]
            inside = starts + length < len(text)
            starts, nodes = starts[inside], nodes[inside]


class Pieces:
    """The pieces of a SentencePiece model with log scores, and the codes of its bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        found = SentencePieceProcessor(model_proto=model)
        ids = range(found.get_piece_size())
        self.bytes = np.array([found.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        names = [found.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (found.is_byte(i) or found.is_control(i) or found.is_unknown(i) or found.is_unused(i))]
        # Texts are coded word by word, so a piece may start with blanks but hold none further on.
        if several := [names[i] for i in plain if "▁" in names[i].lstrip("▁")]:
            raise ValueError(f"pieces of several words aren't supported: {several[:3]}")
        raw = np.array([found.get_score(i) for i in ids])
        ranked = (raw[plain] == np.round(raw[plain])).all()
        self.scores = np.zeros(len(names))
        self.scores[plain] = -np.log(RANK_OFFSET - raw[plain]) if ranked else raw[plain]
        self.byte_score = self.scores[plain].min() - BYTE_PENALTY
        self.scores[self.bytes] = self.byte_score
        self.plain = {names[i].encode(): i for i in plain}
        self.blanks = np.array([len(n) - len(n.lstrip("▁")) for n in names])  # before each piece's word
        self.text = [b""] * len(names)
        for i in plain:
            self.text[i] = names[i].encode().replace(MARKER, b" ")
        for byte, i in enumerate(self.bytes):
            self.text[i] = bytes([byte])

    @cached_property
    def trie(self) -> DoubleArray:
        """Built when a text is encoded; decoding has no use for it."""
        return DoubleArray(self.plain)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids (little-endian 32-bit) of the best pieces of each word, a blank before it.

        Words may start with more blanks. A marker that the word itself holds is written as bytes."""
        blanks = np.array([1 + len(w) - len(w.lstrip(b" ")) for w in words])
        marked = [MARKER * n + w[n - 1 :] for n, w in zip(blanks.tolist(), words, strict=True)]
        lengths = np.array([len(w) for w in marked])
        text = np.frombuffer(b"".join(marked), np.uint8)
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(text)) - np.repeat(first, lengths)
        word_end = np.repeat(first + lengths, lengths)
        blanks_end = np.repeat(len(MARKER) * blanks, lengths)

        starts, ends, ids = [], [], []
        for at, length, value in self.trie.matches(text):
            held = len(MARKER) * self.blanks[value]
            fits = (at + length <= word_end[at]) & ((held == 0) | (place[at] + held <= blanks_end[at]))
            starts.append(at[fits])
            ends.append(at[fits] + length)
            ids.append(value[fits])
        leads = np.flatnonzero((text & 0xC0) != 0x80)
        widths = np.diff(np.append(leads, len(text)))
        starts.append(leads)  # each character as bytes
        ends.append(leads + widths)
        ids.append(np.full(len(leads), -1))
        start, end, piece = map(np.concatenate, (starts, ends, ids))
        score = np.where(piece >= 0, self.scores[piece], (end - start) * self.byte_score)

        # All words advance together: edges by how far into their word they end.
        order = np.lexsort((end, place[end - 1]))
        start, end, piece, score = start[order], end[order], piece[order], score[order]
        best, back = np.zeros(len(text) + 1), np.zeros(len(text) + 1, np.int64)
        depth = place[end - 1]
        bounds = np.append(np.flatnonzero(np.diff(depth, prepend=-1)), len(depth))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            # A word's first byte is also the end of the word before, which is no score of its own.
            total = np.where(place[start[a:b]] == 0, 0.0, best[start[a:b]]) + score[a:b]
            groups = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            most = np.maximum.reduceat(total, groups)
            hits = np.flatnonzero(total == np.repeat(most, np.diff(np.append(groups, b - a))))[::-1]
            best[end[a:b][groups]] = most
            back[end[a + hits]] = a + hits  # of equal scores the first edge
        return self._paths(words, first, lengths, start, piece, back, text)

    def _paths(self, words, first, lengths, start, piece, back, text) -> list[bytes]:
        """Follow every word's best edges from its end to its start, all words at once."""
        at, owner = first + lengths, np.arange(len(words))
        owners, steps, found = [], [], []
        step = 0
        while len(at):
            edge = back[at]
            owners.append(owner)
            steps.append(np.full(len(at), step))
            found.append(edge)
            at, step = start[edge], step + 1
            more = at > first[owner]
            at, owner = at[more], owner[more]
        owner, steps, edge = map(np.concatenate, (owners, steps, found))
        order = np.lexsort((-steps, owner))
        owner, edge = owner[order], edge[order]
        ids, counts = piece[edge].astype("<i4"), np.bincount(owner, minlength=len(words))
        stops = np.cumsum(counts)
        codes = [ids[a:b].tobytes() for a, b in zip((stops - counts).tolist(), stops.tolist(), strict=True)]
        for word in np.unique(owner[ids < 0]).tolist():  # characters without a piece
            edges = edge[stops[word] - counts[word] : stops[word]]
            parts = [[piece[e]] if piece[e] >= 0 else self._spelled(text, start[e]) for e in edges]
            codes[word] = np.concatenate(parts).astype("<i4").tobytes()
        return codes

    def _spelled(self, text: np.ndarray, at: int) -> np.ndarray:
        """The byte ids of the character at a place."""
        end = at + 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        return self.bytes[text[at:end]]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, without the blank before it."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode()[1:]


def spaced_words(text: bytes) -> list[bytes]:
    """The text's words, each with the blanks before it but for one; the first has one before the text."""
    text = b" " + text
    return SPACED_WORD.findall(text) if b"  " in text else text[1:].split(b" ")


_loaded: dict[int, tuple[Pieces, WordCodes]] = {}


def _pieces(model) -> tuple[Pieces, WordCodes]:
    """This worker's pieces of a broadcast model, kept from task to task."""
    key = hash(model.value)
    if key not in _loaded:
        pieces = Pieces(model.value)
        _loaded.clear()
        _loaded[key] = pieces, WordCodes(pieces.encode_words, CACHED_WORDS)
    return _loaded[key]


def load_model(spark: SparkSession, path: str):
    """A SentencePiece model file, shipped to the workers by broadcast (it is under a MB)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    pieces, codes = _pieces(model)
    for batch in batches:
        words = (spaced_words(text.as_py().encode()) if text.as_py() else [] for text in batch.column(1))
        found = [np.frombuffer(ids, "<i4") for ids in codes.each(words)]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
        ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, "<i4"), *found]), pa.int32()))
        scores = pa.array([float(pieces.scores[x].sum()) for x in found], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), ids, scores], names=["id", "piece_ids", "log_score"])


def _decode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    pieces, _ = _pieces(model)
    for batch in batches:
        texts = [pieces.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None for x in batch.column("piece_ids")]
        rest = [batch.column(c) for c in batch.schema.names]
        yield pa.RecordBatch.from_arrays([*rest, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: id, piece_ids, log_score. Null and empty texts have no pieces."""
    model = load_model(docs.sparkSession, model_path)
    text = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "id long, piece_ids array<int>, log_score double"
    return text.mapInArrow(lambda batches: _encode(batches, model), schema).withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """One row for each row of `encode_pieces`: its columns and the decoded text."""
    model = load_model(encoded.sparkSession, model_path)
    rows = encoded.select(F.col(id_column).alias("id"), "piece_ids", "log_score")
    schema = "id long, piece_ids array<int>, log_score double, text string"
    return rows.mapInArrow(lambda batches: _decode(batches, model), schema).withColumnRenamed("id", id_column)
