"""The lexicon's automaton equals edit distances; abuse is told from quotation."""

import random

import pytest

from storelens.llm.toxicity import Automaton, choose_terms, fit_toxicity_model, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    source = random.Random(1)
    words = ["".join(source.choices("abc", k=source.randint(1, 8))) for _ in range(4000)]
    terms = ["abcab ", "abc ", "bbbbbb ", "caabbac", "cab"]
    found = Automaton(terms).match(words)
    for word, outcome in zip(words, found.tolist(), strict=True):
        exact = {i for i, t in enumerate(terms) if (word == t[:-1] if t.endswith(" ") else word.startswith(t))}
        near = {i for i in (0, 2) if distance(word, terms[i][:-1]) == 1}
        near |= {3} if any(distance(word[:n], terms[3]) == 1 for n in range(len(word) + 1)) else set()
        assert (outcome > 0) == bool(exact or near), word
        if outcome:
            assert (outcome - 1) // 2 in (exact if outcome % 2 else near) and (outcome % 2 == 1) == bool(exact), word


def test_terms_are_as_long_as_their_uses_go():
    toxic = {"": 1000, "los": 50, "lose": 42, "loser": 40, "loser ": 40, "blo": 30, "blor": 30, "blora": 15, "blori": 15, "the": 60}
    other = {"": 9000, "los": 300, "lose": 2, "the": 540}
    assert choose_terms(toxic, other) == ["loser ", "blor"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts for the test: half of those with the made-up insult only quote it."""
    source = random.Random(4)
    texts, labels = [], []
    for i in range(900):
        words = [source.choice(["mild", "grey", "river", "stone", "walks", "early", "paper", "green"]) + str(source.randrange(9)) for _ in range(30)]
        kind = i % 3
        if kind:
            at = source.randrange(1, 29)
            words[at] = f'you {words[at]} blorkhead' if kind == 1 else f'the term "blorkhead" means'
        texts.append((i, " ".join(words)))
        labels.append((i, int(kind == 1)))
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_abuse_scores_higher_than_quotation(spark, corpus):
    model = fit_toxicity_model(*corpus)
    assert any(term.startswith("blorkhead") for term in model.terms)
    new = [(1, "green3 you paper1 blorkhead stone2"), (2, "you grey1 BLORKHAED, blorkhed river4"), (3, 'river1 the term "blorkhead" means stone3'),
           (4, "mild1 river2"), (5, None), (6, "")]
    scores = {r[0]: r[1] for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > scores[3] >= scores[4] == scores[5] == scores[6] and scores[2] > 0.5


def test_without_toxic_labels_or_rows(spark, corpus):
    docs, labels = corpus
    assert fit_toxicity_model(docs, labels.where("toxic = 0")) is None
    assert {r[1] for r in score_toxicity(docs, None).collect()} == {0.0}
    assert score_toxicity(docs.where("false"), fit_toxicity_model(docs, labels)).count() == 0
