"""Small made-up documents shared by the text operator tests."""

from __future__ import annotations

import pytest

LONG = "word and more of the text " * 9_000

# Invented rows: empty and null texts, repeats, symbols, combining marks and one very long text.
TEXTS = [
    (0, "the cat sat on the mat and the cat sat on the rug"),
    (1, ""), (2, None), (3, " \n\t "),
    (4, "a b c a b c a b c\nline two\nline two\n\n \nline two"),
    (5, "Ünïcode é ß 中文 字符 😀 don't WE'LL 12345   spaces nbsp x\x1cy"),
    (6, LONG), (6, LONG), (7, "x" * 5_000), (8, "### $$$ *** %%% <tag> | pipe & more"),
    (9, "ΑΣΣΟΣ ΣΊΣΥΦΟΣ İstanbul ǅ é"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """The rows above with columns that share names with operator outputs."""
    rows = [(i, t, "en", "src", len(t or ""), "x", 1) for i, t in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, found string, shard int")
