import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from made_up import words

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def make_documents(spark):
    def make(texts: dict[int, str | None]):
        rows = [(k, t, "xx", "made-up", len(t or "")) for k, t in texts.items()]
        return spark.createDataFrame(rows, DOCUMENT)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Null, empty, blank, one-word, repeated and very long texts, all made up."""
    long = " ".join(words(1, 60_000))
    same = " ".join(words(2, 120))
    return {1: None, 2: "", 3: " \n\t ", 4: "one", 5: long, 6: same, 7: same, 8: "x" * 300_000, 9: "äöü " * 50, 10: "!!! ???"}
