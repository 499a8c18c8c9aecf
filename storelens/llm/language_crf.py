"""Language of each word, and of each document, by a linear-chain conditional random field.

A word's features are its prefixes and suffixes, the letter trigrams inside it and the word
itself as an entry of a learned lexicon, all hashed into one table of weights. Transitions
between the languages of neighbouring words are learned too, from sequences that switch between
documents of different languages. The forward-backward algorithm gives every word a probability
for each language; a document's language is the one with the most probability over all words.

Words are runs of letters in lower case. All words of a batch form one chain that is cut at the
documents' starts, and the chain's stretches are multiplied through side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import training_fold

BITS = 18  # of a feature's place in the table of weights
TRAINING_DOCUMENTS = 300  # of each language at most, about
TRAINING_WORDS = 60_000  # of each language in the switching sequences
SPAN = 15  # mean words before a training sequence switches
EPOCHS, BATCH, RATE = 4, 4000, 0.3
TOGETHER = 4_000_000  # characters analysed at once

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter; built once in each worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


@dataclass
class Words:
    """Hashed features of the words of some texts."""

    single: np.ndarray  # (words, 6): lexicon entry, prefixes of 2 and 3, suffixes of 1 to 3
    trigrams: np.ndarray  # of all words, one after the other
    first: np.ndarray  # each word's first trigram
    text: np.ndarray  # which text a word is from

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        lengths = np.array([len(t) + 1 for t in texts], np.int64)
        joined = "\n".join([*texts, ""])
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _is_letter()[code]
        edge = np.diff(letter.astype(np.int8), prepend=0, append=0)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # A word's own letters with one mark on either side, so that each has a trigram or more.
        mixed = np.where(letter, code, 0).astype(np.uint32) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        before = np.concatenate((np.zeros(3, np.uint32), mixed, np.zeros(3, np.uint32)))
        at = lambda places: before[places + 3]
        fold = lambda kind, *parts: cls._place(kind, parts)
        here = np.flatnonzero(letter)
        trigrams = fold(1, at(here - 1), at(here), at(here + 1))
        first = np.searchsorted(here, start)
        place = np.arange(len(here), dtype=np.uint32) - np.repeat(first, end - start).astype(np.uint32)
        spelled = mixed[here] * (np.uint32(2) * place + np.uint32(1))
        lexicon = np.add.reduceat(spelled ^ (spelled >> np.uint32(13)), first, dtype=np.uint32) if len(first) else np.empty(0, np.uint32)
        two, last = np.minimum(start + 1, end), end - 1
        back = np.maximum(last - 1, start - 1)
        single = np.stack([
            fold(2, lexicon), fold(3, at(start), at(two)), fold(4, at(start), at(two), at(np.minimum(start + 2, end))),
            fold(5, at(last)), fold(6, at(back), at(last)), fold(7, at(np.maximum(last - 2, start - 1)), at(back), at(last)),
        ], axis=1)
        return cls(single, trigrams, first, np.repeat(np.arange(len(texts)), lengths)[start])

    @staticmethod
    def _place(kind: int, parts: tuple[np.ndarray, ...]) -> np.ndarray:
        h = np.full(len(parts[0]), kind * 0x85EBCA6B & 0xFFFFFFFF, np.uint32)
        for part in parts:
            h = (h ^ part) * np.uint32(0xC2B2AE35)
            h ^= h >> np.uint32(16)
        return (h >> np.uint32(32 - BITS)).astype(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """(words, languages): sums of the features' weights, trigrams by their mean."""
        if not len(self.first):
            return np.zeros((0, weights.shape[1]))
        counts = np.diff(np.append(self.first, len(self.trigrams)))
        total = np.add.reduceat(weights[self.trigrams], self.first, axis=0) / counts[:, None]
        for k in range(self.single.shape[1]):
            total += weights[self.single[:, k]]
        return total.astype(np.float64)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(each word's probabilities, expected transitions) over chains that begin at `starts`."""
    n, labels = scores.shape
    width = max(int(np.sqrt(n)), 1)  # words in a stretch
    rows = -(-n // width)
    heat = np.ones((rows * width, labels))
    heat[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    cut = np.ones(rows * width, bool)
    cut[:n] = starts
    heat, cut = heat.reshape(rows, width, labels), cut.reshape(rows, width)
    move = np.exp(transitions - transitions.max())
    free = np.full((labels, labels), 1.0 / labels)

    # What each stretch does to the probabilities that enter it.
    product = np.broadcast_to(np.eye(labels), (rows, labels, labels)).copy()
    for t in range(width):
        moved = product.reshape(-1, labels) @ move
        moved = moved.reshape(rows, labels, labels)
        if cut[:, t].any():
            moved[cut[:, t]] = product[cut[:, t]] @ free
        product = moved * heat[:, t, None, :]
        product /= product.max(axis=(1, 2), keepdims=True)
    enter, leave = np.ones((rows, labels)), np.ones((rows, labels))
    for r in range(1, rows):
        enter[r] = enter[r - 1] @ product[r - 1]
        enter[r] /= enter[r].sum()
        back = product[rows - r] @ leave[rows - r]
        leave[rows - r - 1] = back / back.sum()

    ahead, behind = np.empty_like(heat), np.empty_like(heat)
    state = enter
    for t in range(width):
        moved = np.where(cut[:, t, None], state.sum(axis=1, keepdims=True) / labels, state @ move)
        state = moved * heat[:, t]
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    state = leave
    for t in range(width - 1, -1, -1):
        behind[:, t] = state
        state = state * heat[:, t]
        state = np.where(cut[:, t, None], state.sum(axis=1, keepdims=True) / labels, state @ move.T)
        state /= state.sum(axis=1, keepdims=True)
    ahead, behind = ahead.reshape(-1, labels)[:n], behind.reshape(-1, labels)[:n]
    found = ahead * behind
    found /= found.sum(axis=1, keepdims=True)

    inner = np.flatnonzero(~starts)
    right = heat.reshape(-1, labels)[inner] * behind[inner]
    weight = 1 / np.einsum("ni,ij,nj->n", ahead[inner - 1], move, right) if len(inner) else np.empty(0)
    expected = move * ((ahead[inner - 1] * weight[:, None]).T @ right)
    return found, expected


@dataclass
class LanguageModel:
    """Weights of the features and transitions for each language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
        """Maximise the likelihood of the words' languages in sequences that switch."""
        random = np.random.default_rng(seed)
        languages = sorted(set(labels))
        pools = {x: [w for t, y in zip(texts, labels, strict=True) if y == x for w in t.split()] for x in languages}
        spans: list[tuple[int, list[str]]] = []
        for number, language in enumerate(languages):
            words, used, goal = pools[language], 0, TRAINING_WORDS
            while words and used < goal:
                length = int(random.geometric(1 / SPAN))
                start = int(random.integers(len(words)))
                spans.append((number, words[start : start + length]))
                used += length
        random.shuffle(spans)
        weights = np.zeros((1 << BITS, len(languages)), np.float32)
        squares = np.full_like(weights, 1e-4)
        transitions = np.zeros((len(languages), len(languages)))
        moves = np.full_like(transitions, 1e-4)
        sequences, held, size = [], [], 0
        for span in spans:
            held.append(span)
            size += len(span[1])
            if size >= BATCH:
                sequences.append(held)
                held, size = [], 0
        sequences += [held] if held else []
        parts = []
        for spans in sequences:
            words = Words.of([" ".join(w) for _, w in spans])
            if len(words.text):
                parts.append((words, np.array([n for n, _ in spans])[words.text]))
        for _ in range(EPOCHS):
            for i in random.permutation(len(parts)):
                words, truth = parts[i]
                starts = np.zeros(len(truth), bool)
                starts[0] = True
                found, expected = forward_backward(words.scores(weights), transitions, starts)
                gap = -found
                gap[np.arange(len(truth)), truth] += 1
                counts = np.diff(np.append(words.first, len(words.trigrams)))
                places = np.concatenate([words.trigrams, words.single.T.ravel()])
                shares = np.concatenate([np.repeat(gap / counts[:, None], counts, axis=0), *[gap] * words.single.shape[1]])
                touched, where = np.unique(places, return_inverse=True)
                slope = np.stack([np.bincount(where, shares[:, k], len(touched)) for k in range(len(languages))], axis=1)
                squares[touched] += slope**2
                weights[touched] += RATE * slope / np.sqrt(squares[touched])
                slope = -expected
                np.add.at(slope, (truth[:-1], truth[1:]), 1)
                moves += slope**2
                transitions += RATE * slope / np.sqrt(moves)
        return cls(languages, weights, transitions)

    def label_words(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """The texts' words and their probabilities for each language."""
        words = Words.of([t.lower() for t in texts])
        if not len(words.text):
            return words, np.zeros((0, len(self.languages)))
        starts = np.diff(words.text, prepend=-1) > 0
        return words, forward_backward(words.scores(self.weights), self.transitions, starts)[0]

    def label_texts(self, texts: list[str]) -> list[tuple[str, float]]:
        """(language, its share of the words' probabilities); 'und' and 0 without letters."""
        words, found = self.label_words(texts)
        totals = np.stack([np.bincount(words.text, found[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
        counts = np.bincount(words.text, minlength=len(texts))
        best = totals.argmax(axis=1)
        return [(self.languages[b], float(min(totals[i, b] / n, 1.0))) if n else ("und", 0.0)
                for i, (b, n) in enumerate(zip(best, counts.tolist(), strict=True))]


def fit_language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> LanguageModel | None:
    """Fit on about TRAINING_DOCUMENTS whole documents of each language outside fold 0.

    None if no document has a language."""
    usable = docs.where((training_fold(id_column) != 0) & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(lang_column).count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(id_column), F.lit(1_000_000))
    chosen = F.lit(False)
    for language, n in counts.items():
        chosen = chosen | ((F.col(lang_column) == language) & (draw * n < 1_000_000 * TRAINING_DOCUMENTS))
    rows = usable.where(chosen).select(F.lower(text_column).alias("text"), F.col(lang_column).alias("lang"), id_column).orderBy(id_column).collect()
    return LanguageModel.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def _label(batches: Iterator[pa.RecordBatch], shipped) -> Iterator[pa.RecordBatch]:
    model = shipped.value
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        found, held, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= TOGETHER:
                found += model.label_texts(held)
                held, size = [], 0
        found += model.label_texts(held) if held else []
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            names=["id", "lang_pred", "score"],
        )


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row for each document: id, lang_pred, score.

    A text that is null or has no letters is 'und' with a score of 0, and so is every text
    without a model."""
    text = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    if model is None:
        return text.select(F.col("id").alias(id_column), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"id {dict(text.dtypes)['id']}, lang_pred string, score double"
    return text.mapInArrow(lambda batches: _label(batches, shipped), schema).withColumnRenamed("id", id_column)
