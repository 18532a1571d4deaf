"""Fixtures for small edge-case and empty corpora. All text is synthetic."""

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df


@pytest.fixture(scope="session")
def odd_documents(spark):
    return make_documents_df(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])
