import pytest


@pytest.fixture
def docs(spark):
    """Documents made up for a test: (doc_id, text) pairs, with an extra column."""

    def make(*rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")

    return make
