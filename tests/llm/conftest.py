import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table of (doc_id, text) pairs; further columns take odd names."""

    def make(*rows):
        rows = [(i, t, None, "text", 0) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int")

    return make
