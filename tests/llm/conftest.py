"""Shared document fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Provide edge-case documents that every operator must treat as equivalent to ``EDGE_CASE_TEXTS``."""
    return make_edge_case_documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.limit(0)
