"""Quality rules and shards against brute force; models by held-out accuracy."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import language_crf, quality_model, quality_rules, sharding

TEXTS = [None, "", "a b c d", "a b c d e " * 3, "x x x x x x x x x x x x", "one\ntwo\n one\none\n\n\nöne # $ |", "q " * 9000,
         "1 2 3 4 5 6 7 8 9 1 2 3 4 5 0 1 2 3 4 5"]


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_rule_counts(documents):
    found = {r["doc_id"]: tuple(r)[1:7] for r in quality_rules.quality_verdicts(documents(TEXTS)).collect()}
    assert found == {i: counts(t) for i, t in enumerate(TEXTS)}


def test_rare_languages_are_judged_by_themselves_or_not_at_all(documents):
    # Two made-up languages: one is in all but 10 of 12,010 documents, the other in these.
    random = np.random.default_rng(2)
    draw = lambda start, n: " ".join(f"{start}{x}" for x in np.minimum(random.zipf(1.3, n), 10**6))
    for n_words in (200, 110):  # enough for a reference of its own, and too few
        rare = [draw("o", n_words) for _ in range(10 if n_words == 200 else 5)]
        texts = [draw("a", 150) for _ in range(50)] + ["a1 a2"] * 11_950 + rare
        langs = ["aa"] * 12_000 + ["oo"] * len(rare)
        docs = documents(texts, langs)
        assert list(quality_rules.common_words(docs, "text", "lang")) == (["aa", "oo"] if n_words == 200 else ["aa"])
        found = quality_rules.quality_verdicts(docs).where("doc_id >= 12000").collect()
        assert all((r["word_distance"] is None) == (n_words < 200) for r in found)
        assert all(r["kept"] or r["base_failed"] for r in found) and not all(r["base_failed"] for r in found)


def test_shards_hold_equal_rows_and_mixtures(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"),
                                      F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise((F.col("id") % 7).cast("string")).alias("source"))
    rows = sharding.stratified_shards(docs, 24).join(docs, "doc_id").toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == 20_000 and len(sizes) == 24 and sizes.max() - sizes.min() <= 1
    assert all(sorted(x.slot) == list(range(len(x))) for _, x in rows.groupby("shard"))
    mixture = rows.assign(source=rows.source.fillna("none")).groupby(["shard", "source"]).size().unstack()
    assert (mixture.max() - mixture.min()).max() <= 3
    assert set(rows["size"]) == {10} and set(rows.text_crc32) == {zlib.crc32("é".encode())}
    assert sharding.stratified_shards(docs.where("false"), 24).count() == 0


def test_probabilities_equal_all_paths():
    random = np.random.default_rng(1)
    scores, moves = random.normal(size=(6, 3)), random.normal(size=(3, 3))
    starts = np.array([True, False, False, True, False, False])
    want = np.zeros((6, 3))
    for path in np.ndindex(*[3] * 6):
        weight = np.exp(sum(scores[t, y] for t, y in enumerate(path)) + sum(moves[path[t - 1], path[t]] for t in range(6) if not starts[t]))
        for t, y in enumerate(path):
            want[t, y] += weight
    found, _ = language_crf.forward_backward(scores, moves, starts)
    assert found == pytest.approx(want / want.sum(axis=1, keepdims=True))


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return tuple(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))


def test_languages_of_held_out_documents(corpus, documents):
    docs, _ = corpus
    model = language_crf.fit_language_model(docs)
    held_out = docs.where(language_crf.training_fold("doc_id") == 0)
    rows = language_crf.predict_languages(held_out, model).join(held_out, "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.97
    odd = language_crf.predict_languages(documents([None, "", "12 !"]), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}

    # Two languages in one text, word by word.
    texts = {r["lang"]: r["text"].split()[:20] for r in rows if r["lang"] in ("en", "fr") and len(r["text"]) > 2000}
    words, found = model.label_words([" ".join(texts["en"] + texts["fr"])])
    best = [model.languages[k] for k in found.argmax(axis=1)]
    assert best[:15].count("en") > 12 and best[-15:].count("fr") > 12


def test_quality_of_held_out_documents(corpus, documents):
    docs, labels = corpus
    model = quality_model.fit_quality_model(docs, labels)
    rows = quality_model.score_quality(docs.where(quality_model.training_fold("doc_id") == 0), model).join(labels, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.3) == (r["quality"] == 1) for r in rows]) > 0.93
    assert all(0 <= r["score"] <= 1 for r in quality_model.score_quality(documents([None, "", "x"]), model).collect())
    kept = quality_model.drop_poor_documents(documents(["x"] * 3), None, 0.3)
    assert kept.count() == 3
