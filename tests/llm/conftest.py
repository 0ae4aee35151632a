import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, digest long, root int, length string"


@pytest.fixture
def documents(spark):
    """Makes a documents table of (id, text) pairs, with extra columns whose names the
    operators also use."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "src0", len(t or ""), "x", 1, 2, "y") for i, t in rows], SCHEMA)

    return make
