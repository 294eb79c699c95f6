import pytest


@pytest.fixture
def docs_of(spark):
    """Build a documents table from (doc_id, text) pairs or from texts numbered from 0."""

    def build(texts, source="web"):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        rows = [(i, t, "en", source, len(t or "")) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
