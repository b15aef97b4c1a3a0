"""Rows shared by the tests of the text operators."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, counts string, _row int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and blank texts, repeated rows and ids, clashing names."""
    words = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, words, "en", "a", len(words), "own", 1),
        (1, words, "en", "a", len(words), "own", 1),
        (1, "another text under a used id", "en", "a", 28, None, None),
        (2, None, "en", "a", None, None, None),
        (3, "", None, None, 0, None, None),
        (4, " \n\t ", "en", None, 4, None, None),
        (None, words, None, "a", None, None, None),
        (5, "x" * 200_000 + " " + "é \U0001F600 " * 5_000, "en", "a", 1, None, None),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="session")
def texts(documents):
    """The stored documents as plain Python rows."""
    return [(row.doc_id, row.text) for row in documents.select("doc_id", "text").collect()]
