"""Rows that share an id: unique texts stay whole, and repeated rows change nothing."""

import random

import pytest
from pyspark.sql import functions as F

from storelens.llm.chunk_dedup import remove_repeated_passages
from storelens.llm.near_dedup import drop_near_duplicates


def prose(seed: int, words: int = 120) -> str:
    """Invented words for the tests."""
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(2, 8))) for _ in range(words))


@pytest.fixture
def rows(spark):
    return lambda pairs: spark.createDataFrame(pairs, "doc_id long, text string").repartition(3)


def test_a_unique_text_outlives_a_near_copy_with_its_id(rows):
    first, unique = prose(1), prose(2)
    copy = first + " more"
    docs = rows([(1, first), (2, copy), (2, unique), (3, prose(3)), (3, prose(3)), (None, first)])
    kept = [tuple(r) for r in drop_near_duplicates(docs, 80).collect()]
    assert (2, unique) in kept and kept.count((3, prose(3))) == 2 and (None, first) in kept
    assert len([t for i, t in kept if i is not None and t in (first, copy)]) == 1


def test_passages_are_cut_from_the_text_that_repeats_them(rows):
    passage, unique = prose(4), prose(5)
    repeating = prose(6, 30) + " " + passage + " " + prose(7, 30)
    cut = dict(map(tuple, remove_repeated_passages(rows([(1, passage), (2, repeating)])).collect()))[2]
    assert len(cut) < len(repeating) - 400
    found = remove_repeated_passages(rows([(1, passage), (2, repeating), (2, repeating), (2, unique)])).collect()
    assert sorted(map(tuple, found)) == sorted([(1, passage), (2, cut), (2, cut), (2, unique)])


def test_empty_tables_stay_empty(rows):
    empty = rows([(1, "x")]).where(F.lit(False))
    assert drop_near_duplicates(empty, 80).count() == 0 and remove_repeated_passages(empty).count() == 0
