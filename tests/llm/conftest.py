"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, edge_case_rows, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_quality(sample_dir):
    table = pq.read_table(f"{sample_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))
