"""Fixtures shared by the tests of the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, numbered from 0, or from (id, text) pairs."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)

    return build
