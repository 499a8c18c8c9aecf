"""Exact, near and passage deduplication against brute force on rows made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from storelens.llm import chunk_dedup, exact_dedup, near_dedup
from storelens.llm.components import connected_components
from storelens.session import Scratch

ODD = [None, "", " ", "one", "one", "One", "a  b", "a\tb", "a b ", "ü ß 😀", "same " * 3000, "same " * 3001]


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def test_exact_groups(documents):
    texts = ODD + ["copy of a text"] * 40
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(documents(texts)).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(found[i])[1:] == (min(ids), len(ids), i == min(ids), digest)
    kept = exact_dedup.drop_exact_duplicates(documents(texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(ids) for ids in groups.values())


def test_unique_texts_stay_beside_copies_with_the_same_id(spark):
    rows = [(1, "copy"), (None, "copy"), (None, "unique"), (2, "copy"), (2, "unique too"), (None, None)]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert {tuple(r) for r in kept.collect()} == {(1, "copy"), (None, "unique"), (2, "unique too"), (None, None)}


def near_components(texts: list[str | None], percent: int) -> list[int]:
    """Components by comparing all pairs."""
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("percent", [80, 85])
def test_near_components_equal_all_pairs(documents, percent):
    texts = list(ODD)
    draw = random.Random(3)
    for group in range(3):
        base = words(200, group)
        for _ in range(40):  # edits of 0 to 8 words: pairs on both sides of the threshold
            copy = list(base)
            for _ in range(draw.randrange(9)):
                copy[draw.randrange(len(copy))] = "new" + str(draw.random())
            texts.append(" ".join(copy))
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(documents(texts), percent).collect()}
    want = near_components(texts, percent)
    assert [found[i]["component_id"] for i in range(len(texts))] == want
    assert all(found[i]["kept"] == (want[i] == i) for i in range(len(texts)))


@pytest.mark.parametrize("stray", [0, 20])
def test_forms_filled_in_differently(documents, monkeypatch, stray):
    """Texts that share most words but mostly too few to be linked, with a group of copies among them."""
    monkeypatch.setattr(near_dedup, "STRAY", stray)
    draw, form, texts = random.Random(5), words(150, 1), []
    for i in range(120):
        own = words(draw.randrange(10, 45), 1000 + i // 2 if i % 10 < 4 else 2000 + i)  # some come in pairs
        at = draw.randrange(150)
        texts.append(" ".join(form[:at] + own + form[at:]))
    texts += [" ".join([*form, *words(20, 77), str(i)]) for i in range(60)]
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(documents([*texts, *ODD]), 85).collect()}
    want = near_components([*texts, *ODD], 85)
    assert 20 < len(set(want)) < 170
    assert [found[i] for i in range(len(want))] == want


def test_training_text_keeps_one_of_two_texts_that_are_80_percent_alike(spark, documents):
    base = words(104, 1)  # 100 shingles, of which two changed words replace 10: 90 of 110 in common
    copy = [w if i not in (30, 60) else "new" for i, w in enumerate(base)]
    kept = corpus_pipeline.drop_near_copies(spark, documents([" ".join(base), " ".join(copy)]), "")
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(300), 300)
    edges = spark.createDataFrame([(order[i], order[i + 1]) for i in range(299) if i != 150], "a long, b long")
    found = {r[0]: r[1] for r in connected_components(edges, Scratch(spark, "test"), "path").collect()}
    assert found == {n: min(order[:151]) if i < 151 else min(order[151:]) for i, n in enumerate(order)}


@pytest.mark.parametrize("common", [0, chunk_dedup.COMMON])
def test_passages_are_cut_from_all_but_the_first(documents, monkeypatch, common):
    monkeypatch.setattr(chunk_dedup, "COMMON", common)
    passage = " ".join(words(60, 99))
    texts = [f"ü {' '.join(words(30 + i, 200 + i))} {passage} {' '.join(words(40, 300 + i))}" for i in range(6)]
    texts += [" ".join(words(100, 400)), None, "", "short"]
    docs = documents(texts)
    found = chunk_dedup.remove_repeated_passages(docs)
    assert found.columns == docs.columns
    after = {r["doc_id"]: r["text"] for r in found.collect()}
    assert after[0] == texts[0] and [after[i] for i in range(6, 10)] == texts[6:]
    for i in range(1, 6):
        before, _, behind = texts[i].partition(passage)
        left = len(after[i].split()) - len(before.split()) - len(behind.split())
        assert passage not in after[i] and left <= 25
        assert after[i].startswith(before) and after[i].endswith(behind)


def test_passages_without_blanks_and_of_few_words_are_cut(documents):
    def characters(n: int, seed: int) -> str:  # made-up text in Chinese characters
        return "".join(map(chr, random.Random(seed).choices(range(0x4E00, 0x5E00), k=n)))

    unbroken, long_words = characters(400, 1), " ".join(w * 7 for w in words(12, 2))
    for passage, around in [(unbroken, characters), (long_words, None), ("la " * 80, None), ("da di " * 50, None), ("one two three " * 40, None), ("z" * 500, None)]:
        around = around or (lambda n, seed: " " + " ".join(words(n, seed)) + " ")
        texts = [around(50 + i, 10 + i) + passage + around(60 + i, 20 + i) for i in range(4)]
        after = {r["doc_id"]: r["text"] for r in chunk_dedup.remove_repeated_passages(documents(texts)).collect()}
        for i in range(1, 4):
            assert len(texts[i]) - len(after[i]) > 0.6 * len(passage), (passage[:20], i)
            assert after[i].startswith(texts[i][:40]) and after[i].endswith(texts[i][-40:])


def test_chunks_resist_insertion():
    text = " ".join(words(300, 5)).encode()
    spans = lambda raw: {raw[a:b] for w, c in [chunk_dedup.chunk_starts(np.frombuffer(raw, np.uint8))] for a, b in zip(w[c], w[c][1:])}
    before, after = spans(text), spans(b"something new in front " + text)
    assert len(before - after) <= 2


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, lambda docs: near_dedup.near_duplicates(docs, 85), chunk_dedup.remove_repeated_passages])
def test_empty_table(documents, operator):
    assert operator(documents(["x"]).where("false")).count() == 0
