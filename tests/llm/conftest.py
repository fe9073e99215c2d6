import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, pos int, key string"


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text); pos and key are extra columns whose names operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 7, "k") for i, t in rows], DOCUMENTS)
    return make
