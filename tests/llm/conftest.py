import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) rows, with extra columns whose names operators use inside."""

    def make(rows):
        rows = [(doc_id, text, "en", "route", 0, 0, 0) for doc_id, text in rows]
        columns = "doc_id long, text string, lang string, source string, n_chars long, digest int, position int"
        return spark.createDataFrame(rows, columns)

    return make
