import os

import pytest

#: Made up for the tests: odd rows that every operator must handle.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Two words", "it's we're <|endoftext|> x", "日本語 テキスト", "café café", "a" * 5000,
    "x " * 3000, "same text here", "same text here", "line\nline\nother\nline", "tab\tnew\r\nline  double  spaces ",
]


@pytest.fixture(scope="session")
def odd(spark):
    """Rows with nulls, empty and long texts, copies, a repeated row and a clashing extra column."""
    rows = [(i, t, None if i % 5 == 0 else "en", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, size int")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")


@pytest.fixture(scope="session")
def prose(spark):
    """Real sentences are not needed: documents of the smallest table folder."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def word_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
