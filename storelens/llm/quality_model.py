"""Quality classifier: random-indexing word vectors, pooled, and a small neural network.

Every word has a sparse random index vector. A word's own vector is the sum of the index vectors of
its neighbours over the whole corpus, so words used alike have similar ones. These sums are kept
for the vocabulary: the words that most labelled documents share. All words, rare ones too, also
count by their shape (letters and digits by kind, runs as one, other characters as they are; short
words as they are; one form for a word that repeats the one before it), with vectors made the same way.

A document is the mean and the spread of its words' vectors. A two-layer network, fitted on a
sample of labelled documents, turns that into a probability, whose temperature is set on labelled
documents that the network hasn't seen.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import tee
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import training_fold
from storelens.llm.word_codes import WordCodes

FORMS, DIMENSIONS, NONZERO, REACH = 1024, 48, 6, 2
REPEATED = FORMS - 1  # form of a word that repeats the one before it
SHORT = 4  # letters of words that are their own form
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 40, 128, 0.003, 1e-4
TRAINING_ROWS = 12_000  # labelled documents to fit on, about
MOST_WORDS, LEAST_DOCUMENTS = 8_000, 10  # of the vocabulary; of the sample that hold each of its words
INDEXES = 4096  # index vectors that words are dealt by hash
CACHED_WORDS = 400_000
TOGETHER = 500_000  # words whose neighbours are summed at once, about

_RUNS = re.compile(r"(.)\1+", re.DOTALL)
CODE = np.dtype([("form", "<u2"), ("word", "<u2"), ("index", "<u2")])  # word: number in the vocabulary from 1, else 0


def _index_vectors(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, signs) of the entries that aren't 0, for each vector."""
    places = np.array([r.choice(DIMENSIONS, NONZERO, replace=False) for r in np.random.default_rng(seed).spawn(count)])
    return places, np.tile([1, -1], NONZERO // 2)


_PLACES, _SIGNS = _index_vectors(INDEXES, 6)
_INDEX = np.zeros((FORMS, DIMENSIONS), np.int64)
np.put_along_axis(_INDEX, _index_vectors(FORMS, 5)[0], _SIGNS[None, :], axis=1)


def form(word: bytes) -> int:
    """Number of the word's form; forms that share one by chance count as the same."""
    text = word.decode()
    if len(text) > SHORT:
        kinds = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in text)
        text = "~" + _RUNS.sub(r"\1", kinds)
    return zlib.crc32(text.encode()) % REPEATED


_loaded: dict[int, WordCodes] = {}


def _coder(vocabulary: list[str]) -> WordCodes:
    """This worker's codes of words under a vocabulary, kept from task to task."""
    key = hash(tuple(vocabulary))
    if key not in _loaded:
        numbers = {word.encode(): i for i, word in enumerate(vocabulary, 1)}

        def codes(words: list[bytes]) -> list[bytes]:
            found = np.zeros(len(words), CODE)
            found["form"] = list(map(form, words))
            found["word"] = [numbers.get(w, 0) for w in words]
            found["index"] = [zlib.crc32(w) % INDEXES for w in words]
            raw = found.tobytes()
            return [raw[i : i + CODE.itemsize] for i in range(0, len(raw), CODE.itemsize)]

        _loaded.clear()
        _loaded[key] = WordCodes(codes, CACHED_WORDS)
    return _loaded[key]


def _texts(batch: pa.RecordBatch, vocabulary: list[str]) -> Iterator[np.ndarray]:
    """The codes of each text's words."""
    coded, texts = tee((text.as_py() or "").encode().split() for text in batch.column("text"))
    for raw, words in zip(_coder(vocabulary).each(coded), texts, strict=True):
        codes = np.frombuffer(raw, CODE).copy()
        codes["form"][1:][np.fromiter(map(eq, words[1:], words), bool, max(len(words) - 1, 0))] = REPEATED
        yield codes


def _neighbours(words: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """Sums of the index vectors next to each word; a place between documents has the index -1."""
    sums = np.zeros(size * DIMENSIONS)
    for k in range(1, REACH + 1):
        for a, b in ((words[:-k], index[k:]), (words[k:], index[:-k])):
            both = (a > 0) & (b >= 0)
            a, b = a[both] * DIMENSIONS, b[both]
            for place, sign in zip(_PLACES.T, _SIGNS.tolist(), strict=True):
                sums += sign * np.bincount(a + place[b], minlength=len(sums))
    return sums.reshape(size, DIMENSIONS).astype(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch], vocabulary: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of the words of many texts with gaps between them, and whether each place is a word."""
    parts, size = [], 0
    gap = np.zeros(REACH, CODE), np.zeros(REACH, bool)
    for batch in batches:
        for codes in _texts(batch, vocabulary):
            parts += (codes, np.ones(len(codes), bool)), gap
            size += len(codes)
            if size >= TOGETHER:
                yield tuple(map(np.concatenate, zip(*parts, strict=True)))
                parts, size = [], 0
    if parts:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def _contexts(batches: Iterator[pa.RecordBatch], vocabulary: list[str]) -> Iterator[pa.RecordBatch]:
    """The partition's sum of neighbours' index vectors for each form, then for each word."""
    together, sums = np.zeros(FORMS * FORMS, np.int64), np.zeros((len(vocabulary) + 1, DIMENSIONS), np.int64)
    for codes, inside in _stretches(batches, vocabulary):
        forms, index = (np.where(inside, codes[name].astype(np.int64), -1) for name in ("form", "index"))
        for k in range(1, REACH + 1):
            a, b = forms[:-k], forms[k:]
            both = (a >= 0) & (b >= 0)
            together += np.bincount(a[both] * FORMS + b[both], minlength=FORMS * FORMS)
        sums += _neighbours(codes["word"].astype(np.int64), index, len(sums))
    together = together.reshape(FORMS, FORMS)
    together = together + together.T
    sums = np.concatenate([(together.astype(np.float64) @ _INDEX).astype(np.int64), sums])
    seen = np.flatnonzero(sums.any(axis=1))
    if len(seen):
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in sums[seen].T)], names=["form", *_names()])


def _names() -> list[str]:
    return [f"v{i}" for i in range(DIMENSIONS)]


def word_vectors(docs: DataFrame, text_column: str = "text", vocabulary: list[str] | None = None) -> np.ndarray:
    """Word vectors of unit length from all documents: FORMS of shapes, one of zeros, one for each word.

    Sums are whole numbers, so they don't depend on how Spark deals out the rows."""
    vocabulary = vocabulary or []
    text = docs.select(F.col(text_column).cast("string").alias("text"))
    schema = ", ".join(["form long", *(f"{n} long" for n in _names())])
    sums = text.mapInArrow(lambda batches: _contexts(batches, vocabulary), schema)
    rows = sums.groupBy("form").agg(*(F.sum(n).alias(n) for n in _names())).toArrow()  # one for each form and word
    vectors = np.zeros((FORMS + 1 + len(vocabulary), DIMENSIONS))
    vectors[rows["form"].to_numpy()] = np.stack([rows[n].to_numpy() for n in _names()], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the partition's texts each word occurs."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(set((text.as_py() or "").encode().split()))
    yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def choose_vocabulary(sample: DataFrame) -> list[str]:
    """The words that most documents of the sample hold: MOST_WORDS at most, each in LEAST_DOCUMENTS or more."""
    counts = sample.select("text").mapInArrow(_shared_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= LEAST_DOCUMENTS).orderBy(F.desc("n"), "word").limit(MOST_WORDS)
    return [row["word"] for row in rows.collect()]


def _pooled(batch: pa.RecordBatch, model: Pooling) -> np.ndarray:
    """Mean and spread of each text's vectors, by shape and by word; zeros without words."""
    shares, words = np.zeros((batch.num_rows, FORMS)), np.zeros((batch.num_rows, 2 * DIMENSIONS))
    for row, pooled, codes in zip(shares, words, _texts(batch, model.vocabulary), strict=True):
        if len(codes):
            row += np.bincount(codes["form"], minlength=FORMS) / len(codes)
            known, times = np.unique(codes["word"], return_counts=True)
            vectors, weight = model.vectors[FORMS + known.astype(np.int64)], times / len(codes)
            pooled[:DIMENSIONS] = weight @ vectors
            pooled[DIMENSIONS:] = np.sqrt(np.maximum(weight @ vectors**2 - pooled[:DIMENSIONS] ** 2, 0))
    shapes = model.vectors[:FORMS]
    mean = shares @ shapes
    return np.hstack([mean, np.sqrt(np.maximum(shares @ shapes**2 - mean**2, 0)), words])


@dataclass
class Pooling:
    """A vocabulary and the vectors of shapes and words."""

    vocabulary: list[str]
    vectors: np.ndarray


@dataclass
class QualityModel:
    """A network of two layers over pooled word vectors."""

    pooling: Pooling
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @staticmethod
    def _run(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = layers
        hidden = np.maximum(x @ a + b, 0)
        return hidden, hidden @ c + d

    @classmethod
    def fit(cls, pooling: Pooling, x: np.ndarray, y: np.ndarray, tuning: np.ndarray, seed: int = 0) -> QualityModel:
        """Fit the layers on the rows outside `tuning` and the temperature on the others."""
        random = np.random.default_rng(seed)
        centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - centre) / scale
        layers = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                  random.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
        means, squares, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
        rows = np.flatnonzero(~tuning) if (~tuning).any() else np.arange(len(y))
        for _ in range(EPOCHS):
            order = random.permutation(rows)
            for start in range(0, len(order), BATCH):
                some = order[start : start + BATCH]
                hidden, out = cls._run(x[some], layers)
                gap = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[some]) / len(some)
                back = np.outer(gap, layers[2]) * (hidden > 0)
                slopes = [x[some].T @ back, back.sum(axis=0), hidden.T @ gap, gap.sum(keepdims=True)]
                step += 1
                for p, g, m, v in zip(layers, slopes, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= RATE * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) + DECAY * p)
        model = cls(pooling, centre, scale, layers)
        if tuning.any():
            out = cls._run(x[tuning], layers)[1]
            loss = lambda t: np.logaddexp(0, np.where(y[tuning] > 0, -out, out) / t).mean()
            model.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
        return model

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of pooled vectors."""
        out = self._run((x - self.centre) / self.scale, self.layers)[1]
        return 1 / (1 + np.exp(-np.clip(out / self.temperature, -30, 30)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality") -> QualityModel | None:
    """Word vectors from all documents; vocabulary and network from about TRAINING_ROWS labelled ones.

    Labels of fold 0 are never read. Fold 1 sets the temperature. None without labels."""
    known = labels.where((training_fold(id_column) != 0) & F.col(label_column).isNotNull())
    known = known.groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("double").alias("label"))
    total = max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * total < 1_000_000 * TRAINING_ROWS)
    text = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = text.join(F.broadcast(known), "id").withColumn("fold", training_fold("id"))
    vocabulary = choose_vocabulary(sample)
    pooling = Pooling(vocabulary, word_vectors(docs, text_column, vocabulary))
    shipped = docs.sparkSession.sparkContext.broadcast(pooling)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _pooled(batch, shipped.value)
            flat = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("fold"), flat], names=["label", "fold", "x"])

    rows = sample.mapInArrow(pooled, "label double, fold long, x array<double>").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r["x"])  # the fit depends on the order
    x, y = np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows])
    return QualityModel.fit(pooling, x, y, np.array([r["fold"] == 1 for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row for each document: id, score. Null and empty texts are scored as texts without
    words; without a model, all scores are 1."""
    text = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    if model is None:
        return text.select(F.col("id").alias(id_column), F.lit(1.0).alias("score"))
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                scores = shipped.value.scores(_pooled(some, shipped.value.pooling))
                yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(scores)], names=["id", "score"])

    return text.mapInArrow(scored, f"id {dict(text.dtypes)['id']}, score double").withColumnRenamed("id", id_column)


def drop_poor_documents(docs: DataFrame, model: QualityModel | None, least: float, text_column: str = "text") -> DataFrame:
    """The documents that score `least` or more, with all their columns."""
    if model is None:
        return docs
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                text = pa.RecordBatch.from_arrays([some.column(text_column)], names=["text"])
                yield some.filter(pa.array(shipped.value.scores(_pooled(text, shipped.value.pooling)) >= least))

    return docs.mapInArrow(good, docs.schema)
