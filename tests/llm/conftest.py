"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(small_dir) -> dict[int, str]:
    """Mapping of ``doc_id`` to text for the small ``documents`` table."""
    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))
