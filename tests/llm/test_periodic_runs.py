"""Runs equal those found by comparing each text with itself at every distance."""

import random

from storelens.llm.periodic_runs import LEAST_WORDS, periodic_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                if i - start + period >= max(LEAST_WORDS, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return [(start, length, period) for (start, length), period in sorted(found.items())]


def texts():
    """Invented texts: few different words, repeated stretches, a Fibonacci word, and odd ones."""
    source = random.Random(2)
    for _ in range(300):
        n, kinds = source.choice([1, 11, 12, 13, 40, 150]), source.choice([1, 2, 3, 20])
        words = [f"w{source.randrange(kinds)}" for _ in range(n)]
        first, period = source.randrange(n), source.randint(1, 1 + n // 3)
        yield " ".join(words[:first] + [words[first + (i - first) % min(period, n - first)] for i in range(first, n)] + words[: source.randrange(n)])
    a, b = "a", "a b"
    while len(b) < 800:
        a, b = b, f"{b} {a}"
    yield from (b, "x " * 3000, None, "", " \n\t ", "é ü " * 12, "one two\vthree")


def test_runs_and_collapsed_texts(documents):
    given = list(texts())
    rows = periodic_runs(documents(given)).collect()
    assert len(rows) == len(given)
    for row in rows:
        words = [w.decode() for w in (given[row["doc_id"]] or "").encode().split()]
        expected = all_runs(words)
        assert [tuple(r) for r in row["runs"]] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_table(documents):
    assert periodic_runs(documents(["x"]).where("false")).count() == 0
