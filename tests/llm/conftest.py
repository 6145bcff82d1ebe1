import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

DOCS = "doc_id long, text string, lang string, source string, n_chars long, `key` string, row string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text[, source]) rows, with extra columns whose names could clash."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), "clash", "clash") for r in rows]
        return spark.createDataFrame(full, DOCS)

    return make
