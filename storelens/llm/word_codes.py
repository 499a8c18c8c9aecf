"""Codes of texts put together from codes of their words.

Tokenizers that never join characters across white space code a text word by word, and most
words of a corpus are ones seen before. A worker therefore keeps the codes of the words it has
met, up to a bound, and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

MOST_WORDS = 1_200_000  # codes that a worker keeps; about 200 MB
TOGETHER = 50_000  # words looked up at once
MARK = b"\x01"  # between words that are coded together
END = 2  # id after each document's last
PLAIN = re.compile(r"([A-Za-z]+)([!-/:-@\[-`{-~]*)")  # letters, then punctuation
PLAIN_MARK = "0"  # between plain words


class WordCodes:
    """Codes of words as bytes, from a function that codes a list of new words.

    A worker runs tasks of many jobs; only the codes used last stay in its memory."""

    latest: ClassVar[WordCodes | None] = None

    def __init__(self, code: Callable[[list[bytes]], list[bytes]], most: int = MOST_WORDS):
        self.code, self.most, self.known = code, most, {}

    def __call__(self, words: list[bytes]) -> bytes:
        """The joined codes of the words."""
        return b"".join(self._codes(words))

    def each(self, texts: Iterable[list[bytes]]) -> Iterator[bytes]:
        """The joined codes of each text's words; new words are coded for many texts at once."""
        words, ends = [], [0]
        for text in texts:
            words += text
            ends.append(len(words))
            if len(words) >= TOGETHER:
                yield from self._joined(words, ends)
                words, ends = [], [0]
        yield from self._joined(words, ends)

    def _joined(self, words: list[bytes], ends: list[int]) -> Iterator[bytes]:
        codes = self._codes(words)
        for start, end in pairwise(ends):
            yield b"".join(codes[start:end])

    def _codes(self, words: list[bytes]) -> list[bytes]:
        if WordCodes.latest is not self:
            if WordCodes.latest is not None:
                WordCodes.latest.known = {}
            WordCodes.latest = self
        codes = list(map(self.known.get, words))
        missing = [i for i, code in enumerate(codes) if code is None]
        if missing:
            new = list({words[i] for i in missing})
            coded = dict(zip(new, self.code(new), strict=True))
            for i in missing:
                codes[i] = coded[words[i]]
            if len(self.known) + len(new) > self.most and 4 * len(missing) > len(words):
                self.known = {}  # the texts have changed; else the first words met are the most frequent
            if len(self.known) + len(new) <= self.most:
                self.known.update(coded)
        return codes


def load_tokenizer(spark: SparkSession, path: str):
    """A tokenizer file of the `tokenizers` library, shipped to the workers by broadcast.

    The file lies beside the session's driver and is a few MB; workers need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_encoders: dict[int, WordCodes] = {}


def _cut(ids: np.ndarray, mark: int) -> list[bytes]:
    """The ids between marks, as bytes."""
    raw, marks = ids.tobytes(), 4 * np.flatnonzero(ids == mark)
    return [raw[a:b] for a, b in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(raw)], strict=True)]


def word_coder(file: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function that codes a list of words with a tokenizer file.

    Most words are ASCII letters and then punctuation. Where the tokenizer only lowers such a word
    and cuts it in two, its model gets the two parts straight away, which takes half the time."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    whole, model = Tokenizer.from_str(file), Tokenizer.from_str(file)
    model.normalizer, model.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.Sequence([])

    def ids_of(tokenizer: Tokenizer, text: str | list[str]) -> np.ndarray:
        parts = isinstance(text, list)
        return np.array(tokenizer.encode_batch_fast([text], is_pretokenized=parts, add_special_tokens=False)[0].ids, "<u4")

    mark, plain_mark = ids_of(whole, MARK.decode()), ids_of(model, [PLAIN_MARK])

    def code_any(words: list[bytes]) -> list[bytes]:
        # One text for many words costs less than a text for each; marks show where they end.
        coded = _cut(ids_of(whole, (b" " + MARK + b" ").join(words).decode()), mark[0]) if len(mark) == 1 else []
        if len(coded) != len(words):  # a word holds the mark itself
            coded = [ids_of(whole, word.decode()).tobytes() for word in words]
        return coded

    signs = [c for c in map(chr, range(33, 127)) if not c.isalnum()]
    probes = [(string.ascii_letters, "!?"), *((c, "'") for c in string.ascii_letters), *(("a", c) for c in signs)]
    if len(plain_mark) != 1 or not all(np.array_equal(ids_of(whole, a + b), ids_of(model, [a.lower(), b])) for a, b in probes):
        return code_any

    def code(words: list[bytes]) -> list[bytes]:
        codes, parts, plain, others = [b""] * len(words), [], [], []
        for i, found in enumerate(map(PLAIN.fullmatch, map(bytes.decode, words))):
            if found is None:
                others.append(i)
                continue
            plain.append(i)
            letters, signs = found.groups()
            parts += (letters.lower(), signs, PLAIN_MARK) if signs else (letters.lower(), PLAIN_MARK)
        if plain:
            for i, ids in zip(plain, _cut(ids_of(model, parts[:-1]), plain_mark[0]), strict=True):
                codes[i] = ids
        if others:
            for i, ids in zip(others, code_any([words[i] for i in others]), strict=True):
                codes[i] = ids
        return codes

    return code


def _encoder(tokenizer) -> WordCodes:
    """This worker's encoder for a broadcast tokenizer file, kept from task to task."""
    key = hash(tokenizer.value)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the worker's core is what Spark gives it
        _encoders.clear()
        _encoders[key] = WordCodes(word_coder(tokenizer.value))
    return _encoders[key]


def encode(batch: pa.RecordBatch, tokenizer) -> Iterator[tuple[int | None, bytes]]:
    """Id and token ids (little-endian unsigned 32-bit, END last) of each row's text.

    The batch has the columns id and text; a null text has no id but END. The ids are those of
    the whole text: the tokenizer's rules treat white space as a boundary."""
    coder, end = _encoder(tokenizer), np.array([END], "<u4").tobytes()
    words = ((text.as_py() or "").encode().split() for text in batch.column(1))
    for key, ids in zip(batch.column(0).to_pylist(), coder.each(words), strict=True):
        yield key, ids + end
