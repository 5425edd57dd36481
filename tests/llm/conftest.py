"""Helpers of the corpus tests: small tables built by hand."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Make a documents table of (doc_id, text) or (doc_id, text, source) rows, with columns the jobs must ignore."""

    def make(rows):
        rows = [(r[0], r[1], r[2] if len(r) > 2 else "a", 1, "x", 2.0) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, words string, row double").repartition(3)

    return make
