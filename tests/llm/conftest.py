import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
