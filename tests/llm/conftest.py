"""Small corpus fixtures for the operator tests. All texts are synthetic."""

from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import make_documents


@pytest.fixture
def docs_of(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from (id, text) pairs."""
    return lambda rows: make_documents(spark, rows)


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
