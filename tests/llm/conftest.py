import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    """The smallest table of documents."""
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty and long texts, repeated rows and a clashing extra column."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a", 1),
        (2, "the QUICK brown fox jumps over the lazy dog near the river bank today", "en", "a", 2),
        (3, None, None, None, None),
        (4, "", "en", "b", 4),
        (5, "word " * 30_000, "de", "b", 5),
        (6, " \n\t ", None, "a", 6),
        (7, "É é ß 中文 😀 x²\n\n\nnext  line ", "fr", None, 7),
        (7, "É é ß 中文 😀 x²\n\n\nnext  line ", "fr", None, 7),
        (None, "no id at all", "en", "a", 8),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, block int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
