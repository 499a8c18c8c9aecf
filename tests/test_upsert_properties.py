"""Properties of the type-1 upsert on generated tables."""

from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.operators.loading import insert_missing, upsert

keys = st.integers(min_value=0, max_value=30)
tables = st.dictionaries(keys, st.integers(min_value=-5, max_value=5), max_size=12)


@settings(max_examples=12, deadline=None)
@given(target=tables, source=tables)
def test_upsert_keeps_every_key_and_source_wins(spark, target, source):
    t = spark.createDataFrame(list(target.items()) or [(0, 0)], "k int, v int")
    t = t if target else t.limit(0)
    s = spark.createDataFrame(list(source.items()) or [(0, 0)], "k int, v int")
    s = s if source else s.limit(0)
    merged = dict(tuple(r) for r in upsert(t, s, ["k"]).collect())
    assert merged == {**target, **source}
    again = dict(tuple(r) for r in upsert(upsert(t, s, ["k"]), s, ["k"]).collect())
    assert again == merged
    kept = dict(tuple(r) for r in insert_missing(t, s, ["k"]).collect())
    assert kept == {**source, **target}
