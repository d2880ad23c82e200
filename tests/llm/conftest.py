"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def sample_rows(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows):
    return {row["doc_id"]: row["text"] for row in sample_rows}


@pytest.fixture(scope="session")
def odd(spark):
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def empty(spark):
    return make_documents_df(spark, [])
