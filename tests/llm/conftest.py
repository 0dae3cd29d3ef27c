"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
)
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def sample_documents() -> list[dict]:
    """Load 1,000 sample documents."""
    return pq.read_table(f"{get_sample_dir('sf0.01')}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    """Return edge-case documents with extra columns that collide with the operators' internal and output columns."""
    return table(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table([], DOCUMENT_SCHEMA)
