from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 0, and a clashing extra column comes along."""

    def build(texts, ids=None):
        rows = [(i, t, "src") for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, shard string")

    return build
