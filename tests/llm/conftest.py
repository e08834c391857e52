import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample(sample_folder) -> dict[int, str]:
    """Sample document texts keyed by `doc_id`."""
    table = pq.read_table(Path(sample_folder, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd(spark):
    """Edge cases: null, duplicate and extreme ids; null, blank and long texts; column conflicts."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
