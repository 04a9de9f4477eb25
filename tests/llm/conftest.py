from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Edge cases: null, empty and very long texts, duplicate rows, duplicate and null IDs, and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(3)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
