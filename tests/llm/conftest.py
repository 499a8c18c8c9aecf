import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id long, text string, lang string, source string, id string, start string"


@pytest.fixture
def documents(spark):
    """A table of documents from texts, with columns whose names the operators use inside."""

    def made(texts: list[str | None], langs: list[str | None] | None = None) -> DataFrame:
        langs = langs or [None] * len(texts)
        rows = [(i, t, g, None if i % 7 == 6 else f"s{i % 3}", "x", None) for i, (t, g) in enumerate(zip(texts, langs, strict=True))]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return made
