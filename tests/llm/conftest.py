import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, lang[, source]]) rows, with a column whose name clashes."""
    def make(rows):
        full = [(*row, *[None] * (4 - len(row)), 7) for row in rows]
        return spark.createDataFrame(
            full, "doc_id bigint, text string, lang string, source string, class_id bigint")
    return make
