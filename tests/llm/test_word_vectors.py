"""Word vectors are the sums of their neighbours' index vectors and tell long words apart."""

import random
import zlib

import numpy as np

from storelens.llm import quality_model as model


def test_vectors_equal_a_direct_sum(documents):
    texts = ["one two three two one", "three two two", None, "", "one", "rare two words three"]
    vocabulary = ["two", "three", "one"]
    sums = np.zeros((3, model.DIMENSIONS))
    for text in texts:
        words = (text or "").split()
        for i, word in enumerate(words):
            for j in range(max(i - model.REACH, 0), min(i + model.REACH + 1, len(words))):
                if i != j and word in vocabulary:
                    index = zlib.crc32(words[j].encode()) % model.INDEXES
                    sums[vocabulary.index(word), model._PLACES[index]] += model._SIGNS
    found = model.word_vectors(documents(texts), vocabulary=vocabulary)[model.FORMS + 1 :]
    assert np.allclose(found, sums / np.linalg.norm(sums, axis=1, keepdims=True))


def test_documents_that_differ_in_long_words_only(spark):
    """Invented words of one shape; those of poor documents keep company of their own."""
    source = random.Random(3)
    good, poor = ([f"{start}{a}{b}lomar" for a in "bcdfg" for b in "aeiou"] for start in ("ta", "pe"))
    rows = [(i, " ".join(source.choices(poor if i % 2 else good, k=40)), i % 2) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    fitted = model.fit_quality_model(docs, docs.selectExpr("doc_id", "1 - bad as quality"))
    scores = {r[0]: r[1] for r in model.score_quality(docs, fitted).collect()}
    assert np.mean([(scores[i] > 0.5) == (bad == 0) for i, _, bad in rows]) > 0.98
    assert model.score_quality(docs.where("false"), fitted).count() == 0
