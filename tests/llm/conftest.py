"""Shared fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from marketlake.llm import jobs
from marketlake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns


@pytest.fixture(autouse=True)
def no_leftover_caches(spark) -> Iterator[None]:
    """Clear the cache after each test, since Spark checks every later query plan against all cached plans."""
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return resolve_tokenizer_path(jobs.TOKENIZER_FILENAME)
