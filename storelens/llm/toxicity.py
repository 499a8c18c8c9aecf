"""Toxicity score from a learned lexicon, matched with misspellings, and the words around each match.

Terms are words, or beginnings of words, that toxic documents use far more often than others. They
are found by comparing how many different surroundings they have in either kind, so a passage that
was copied a thousand times counts once. Their trie, intersected with the automata of all words
within one edit of a term, is one automaton with a table of transitions, through which many words
are run at once.

A match counts for as much as labelled documents say. What stands around it tells abuse from
quotation: the words in a small window, and quotation marks around the match, shift its weight. A
logistic function of the strongest match and of all together gives the document's score.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text import training_fold
from storelens.llm.word_codes import WordCodes
from storelens.session import Scratch

TOXIC_ROWS, OTHER_ROWS = 6_000, 14_000  # labelled documents to learn from, about
LEAST_LETTERS, MOST_LETTERS = 3, 16  # of a term
LEAST_SURROUNDINGS, LEAST_ODDS, LEAST_EVIDENCE = 5, 8.0, 30.0
SHARE_KEPT = 0.9  # of a term's uses that a longer one must have to take its place
MOST_TERMS = 500
MISSPELT_WORD, MISSPELT_START = 5, 7  # letters from which one edit is allowed in a word, or in a beginning of words
WINDOW, PLACES, QUOTED = 4, 2048, 0  # words on either side; numbers of their forms; that of a quoted match
QUOTES = "\"'`“”„«»‘’‹›"
SIGNS = QUOTES + "!#$%&()*+,-./:;<=>?@[\\]^_{|}~¡¿…–—"
END = " "  # closes a term that is a whole word
CACHED_WORDS = 400_000

CODE = np.dtype([("match", "<u2"), ("place", "<u2"), ("quote", "u1")])


def plain(word: str) -> str:
    """The word in lower case without the signs around it."""
    return word.strip(SIGNS).lower()


class Automaton:
    """Words within one edit of a term, as a table: next state for each state and letter.

    `outcome` is 2 * term + 1 for a term as it is spelt, 2 * term + 2 for one with an edit, else 0."""

    def __init__(self, terms: list[str]):
        self.letters = {c: i + 1 for i, c in enumerate(sorted(set("".join(terms))))}
        self.longest = max(map(len, terms), default=0) + 2
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends[node] = number
        edits = [len(t.rstrip(END)) >= (MISSPELT_WORD if t.endswith(END) else MISSPELT_START) for t in terms]

        def closed(nodes: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With the states that a letter left out of the word leads to; an edit is used once."""
            nodes = nodes | {(child, 1) for node, used in nodes if not used for letter, child in children[node].items() if letter != END}
            return frozenset((node, used) for node, used in nodes if not used or (node, 0) not in nodes)

        def after(nodes: frozenset[tuple[int, int]], letter: str) -> set[tuple[int, int]]:
            found = set()
            for node, used in nodes:
                if letter in children[node]:
                    found.add((children[node][letter], used))
                if not used and letter != END:
                    found.add((node, 1))  # one letter too many
                    found |= {(child, 1) for other, child in children[node].items() if other not in (letter, END)}
            return found

        start = (closed({(0, 0)}), 0)
        numbers, queue, rows, self.outcome = {start: 0}, [start], [], []
        for nodes, outcome in queue:  # grows on the way
            self.outcome.append(outcome)
            known = {letter for node, _ in nodes for letter in children[node]}
            reached = {}
            for letter in [*sorted(known), ""]:  # the empty one stands for all others
                nexts = closed(after(nodes, letter)) if letter else closed(after(nodes, "\0"))
                matches = [2 * ends[n] + 1 + used for n, used in nexts if n in ends and (not used or edits[ends[n]])]
                best = min([*matches, *([outcome] if outcome else [])], key=lambda m: (m % 2 == 0, m), default=0)
                # A term as it is spelt settles the matter; after a misspelt one, only that can come.
                state = (frozenset() if best % 2 else frozenset(x for x in nexts if not (best and x[1])), best)
                if state not in numbers:
                    numbers[state] = len(queue)
                    queue.append(state)
                reached[letter] = numbers[state]
            row = np.full(len(self.letters) + 1, reached[""], np.int32)
            for letter in known:
                row[self.letters[letter]] = reached[letter]
            if END in self.letters and END not in known:
                row[self.letters[END]] = numbers.setdefault((frozenset(), outcome), len(queue))
                if numbers[frozenset(), outcome] == len(queue):
                    queue.append((frozenset(), outcome))
            rows.append(row)
        self.table, self.outcome = np.array(rows), np.array(self.outcome)
        self.classes = np.zeros(max(map(ord, self.letters), default=0) + 2, np.int32)
        for letter, number in self.letters.items():
            self.classes[ord(letter)] = number

    def match(self, words: list[str]) -> np.ndarray:
        """Outcome for each word. Of long words, only as much is read as can tell terms apart."""
        if not words:
            return np.empty(0, np.int64)
        texts = np.array([w[: self.longest] + END for w in words])
        letters = texts.view(np.uint32).reshape(len(words), -1)
        classes = self.classes[np.minimum(letters, len(self.classes) - 1)]
        state = np.zeros(len(words), np.int32)
        for place in range(classes.shape[1]):
            state = np.where(letters[:, place] > 0, self.table[state, classes[:, place]], state)
        return self.outcome[state]


def _codes(automaton: Automaton, words: list[bytes]) -> list[bytes]:
    """Match, form and quotation marks of each word."""
    texts = [w.decode() for w in words]
    forms = list(map(plain, texts))
    found = np.zeros(len(words), CODE)
    found["match"] = automaton.match(forms)
    found["place"] = [1 + zlib.crc32(f.encode()) % (PLACES - 1) for f in forms]
    opens = np.array([t[0] in QUOTES for t in texts], np.uint8)
    closes = np.array([t.rstrip(".,;:!?)…")[-1:] in QUOTES and len(t) > 1 for t in texts], np.uint8)
    found["quote"] = opens + 2 * closes
    raw = found.tobytes()
    return [raw[i : i + CODE.itemsize] for i in range(0, len(raw), CODE.itemsize)]


@dataclass
class ToxicityModel:
    """A lexicon with weights, those of the words around a match, and the final function's factors."""

    terms: list[str]
    weights: np.ndarray  # for each outcome of the automaton
    around: np.ndarray  # for each form of a word in the window
    factors: np.ndarray | None = None


_loaded: dict[tuple[str, ...], WordCodes] = {}


def _coder(terms: list[str]) -> WordCodes:
    """This worker's automaton for a lexicon, kept from task to task."""
    key = tuple(terms)
    if key not in _loaded:
        automaton = Automaton(terms)
        _loaded.clear()
        _loaded[key] = WordCodes(lambda words: _codes(automaton, words), CACHED_WORDS)
    return _loaded[key]


def _matches(batch: pa.RecordBatch, terms: list[str]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For each text its number of words, the outcomes, and the forms around each of them."""
    words = ((text.as_py() or "").encode().split() for text in batch.column("text"))
    for raw in _coder(terms).each(words):
        codes = np.frombuffer(raw, CODE)
        at = np.flatnonzero(codes["match"])
        around = []
        for i in at.tolist():
            low = max(i - WINDOW, 0)
            near = codes[low : i + WINDOW + 1]
            before, behind = near["quote"][: i - low + 1] & 1, near["quote"][i - low :] & 2
            forms = np.delete(near["place"], i - low)
            around.append(np.append(forms, QUOTED) if before.any() and behind.any() else forms)
        yield len(codes), codes["match"][at], around


def _features(batch: pa.RecordBatch, model: ToxicityModel) -> np.ndarray:
    """One, the strongest match, all matches, and all matches for each word, of every text."""
    rows = np.zeros((batch.num_rows, 4))
    for row, (n_words, outcomes, around) in zip(rows, _matches(batch, model.terms), strict=True):
        row[0] = 1
        if len(outcomes):
            shifts = np.array([np.clip(model.around[forms].sum(), -6, 2) for forms in around])
            evidence = np.maximum(model.weights[outcomes] + shifts, 0)
            row[1:] = evidence.max() / 4, math.log1p(evidence.sum()), math.log1p(100 * evidence.sum() / n_words) / 4
    return rows


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different (word, surroundings) of the partition's texts."""
    seen = set()
    for batch in batches:
        new = set()
        for text in batch.column("text"):
            words = ["", *map(plain, (text.as_py() or "").split()), ""]
            new.update((w + END, zlib.crc32(f"{a} {b}".encode())) for a, w, b in zip(words, words[1:], words[2:]) if len(w) >= LEAST_LETTERS)
        new -= seen
        seen |= new
        words, around = zip(*new, strict=True) if new else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(around, pa.int64())], names=["word", "around"])


def _starts(uses: DataFrame) -> DataFrame:
    """How many different uses there are of each beginning of a word; the empty one counts all."""
    words = uses.groupBy("word").agg(F.count("*").alias("n"))
    lengths = F.concat(F.array(F.lit(0)), F.sequence(F.lit(LEAST_LETTERS), F.least(F.length("word"), F.lit(MOST_LETTERS))))
    starts = words.select("n", F.explode(F.transform(lengths, lambda k: F.substring("word", F.lit(1), k))).alias("start"))
    return starts.groupBy("start").agg(F.sum("n").alias("n"))


def choose_terms(toxic: dict[str, int], other: dict[str, int]) -> list[str]:
    """Terms from the numbers of uses of beginnings of words in toxic and in other documents.

    The shortest beginnings that mark toxic documents are taken, each as long as its uses go."""
    n_toxic, n_other = max(toxic.get("", 0), 1), max(other.get("", 0), 1)
    longer = defaultdict(list)
    for start in toxic:
        if len(start) > LEAST_LETTERS:
            longer[start[:-1]].append(start)

    def evidence(start: str) -> float:
        a, b = toxic[start], other.get(start, 0)
        if (a + 0.5) * n_other < LEAST_ODDS * (b + 0.5) * n_toxic:
            return 0.0
        share = n_toxic / (n_toxic + n_other)
        return 2 * (a * math.log(a / ((a + b) * share)) + (b * math.log(b / ((a + b) * (1 - share))) if b else 0))

    found, left = [], [s for s in toxic if len(s) == LEAST_LETTERS]
    while left:
        start = left.pop()
        strength = evidence(start)
        if strength < LEAST_EVIDENCE:
            left += longer[start]
            continue
        while nexts := [s for s in longer[start] if toxic[s] >= SHARE_KEPT * toxic[start]]:
            start = nexts[0]
        found.append((-strength, start))
    return [term for _, term in sorted(found)[:MOST_TERMS]]


def _counts(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    """(kind, number, label, n): in how many texts each outcome, and each form near a match, occurs."""
    counts: Counter[tuple[str, int, bool]] = Counter()
    for batch in batches:
        labels = batch.column("toxic").to_pylist()
        for label, (_, outcomes, around) in zip(labels, _matches(batch, terms), strict=True):
            counts.update(("match", int(x), label) for x in set(outcomes.tolist()))
            counts.update(("around", int(x), label) for forms in around for x in set(forms.tolist()))
            counts["around", -1, label] += len(around)
    rows = [(*key, n) for key, n in counts.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["kind", "number", "toxic", "n"])


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Factors of the logistic function, by Newton's method; either label weighs half."""
    weight = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    factors, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 0.1
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ factors
        factors = factors + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return factors


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       label_column: str = "toxic") -> ToxicityModel | None:
    """A model from about TOXIC_ROWS toxic and OTHER_ROWS other documents; None without toxic ones.

    Labels of fold 0 are never read. Null labels, and those of ids without a document, are ignored."""
    scratch = Scratch(docs.sparkSession, "toxicity")
    known = labels.where((training_fold(id_column) != 0) & F.col(label_column).isNotNull())
    known = known.groupBy(F.col(id_column).alias("id")).agg((F.max(label_column) > 0).alias("toxic"))
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not totals.get(True):
        return None
    chosen = lambda toxic, rows: (F.col("toxic") == toxic) & (
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * totals.get(toxic, 0) < 1_000_000 * rows)
    known = known.where(chosen(True, TOXIC_ROWS) | chosen(False, OTHER_ROWS))
    text = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = scratch.store(text.join(F.broadcast(known), "id").select("text", "toxic"), "sample")

    uses = lambda rows: rows.select("text").mapInArrow(_uses, "word string, around long")
    toxic = scratch.store(_starts(uses(sample.where("toxic")).distinct()).where(F.col("n") >= LEAST_SURROUNDINGS), "toxic-starts")
    other = _starts(uses(sample.where("not toxic"))).join(F.broadcast(toxic.select("start")), "start", "left_semi")
    terms = choose_terms(dict(map(tuple, toxic.collect())), dict(map(tuple, other.collect())))

    rows = sample.mapInArrow(lambda batches: _counts(batches, terms), "kind string, number long, toxic boolean, n long")
    counts = {row[:3]: row[3] for row in rows.groupBy("kind", "number", "toxic").agg(F.sum("n")).collect()}
    model = _weighted(terms, counts, sample.groupBy("toxic").count().collect())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features(batch, model)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array(c) for c in x.T)], names=["toxic", "a", "b", "c", "d"])

    fitted = np.array(sample.mapInArrow(features, "toxic boolean, a double, b double, c double, d double").collect(), float)
    fitted = fitted[np.lexsort(fitted.T)] if len(fitted) else np.zeros((1, 5))  # the fit depends on the order
    model.factors = _fit(fitted[:, 1:], fitted[:, 0])
    scratch.drop("sample", "toxic-starts")
    return model


def _weighted(terms: list[str], counts: dict[tuple[str, int, bool], int], totals: list) -> ToxicityModel:
    """Log odds of each outcome, and by how much the words around a match shift them."""
    texts = {row["toxic"]: row["count"] for row in totals}
    weights = np.zeros(2 * len(terms) + 1)
    for outcome in range(1, len(weights)):
        a, b = (counts.get(("match", outcome, label), 0) for label in (True, False))
        weights[outcome] = math.log((a + 0.5) / (texts.get(True, 0) + 1)) - math.log((b + 0.5) / (texts.get(False, 0) + 1))
        if not a + b:  # a misspelling not met so far
            weights[outcome] = 1.0
    abused, quoted = (counts.get(("around", -1, label), 0) for label in (True, False))
    around = np.zeros(PLACES)
    for place in range(PLACES):
        a, b = (counts.get(("around", place, label), 0) for label in (True, False))
        # More matches in clean documents than expected speak for a quotation.
        expected = (a + b) * quoted / max(abused + quoted, 1)
        around[place] = math.log((expected + 3) / (b + 3))
    around[QUOTED] -= 1.0
    return ToxicityModel(terms, weights, around)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of the documents: id, score from 0 to 1, higher for toxic texts.

    Null and empty texts are scored as texts without a match; without a model, all scores are 0."""
    text = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    if model is None:
        return text.select(F.col("id").alias(id_column), F.lit(0.0).alias("score"))
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = _features(batch, shipped.value) @ shipped.value.factors
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))], names=["id", "score"])

    return text.mapInArrow(scored, f"id {dict(text.dtypes)['id']}, score double").withColumnRenamed("id", id_column)
