"""Helpers for the text operators' tests. All texts here are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in any column, empty, blank and very long texts, and repeated texts."""
    long_text = " ".join(f"word{i % 977} and{i % 131}" for i in range(40_000))
    plain = " ".join(f"stone{i}" for i in range(60))
    rows = [(1, None, None, None, None), (2, "", "en", "src1", 0), (3, " \n\t ", "en", None, 4), (4, plain, "en", "src1", 9),
            (5, plain, "en", "src2", 9), (6, long_text, "de", "src11", 1), (7, "one", None, "src1", 3), (8, "ein Wort é 中", "de", "x", 9)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
