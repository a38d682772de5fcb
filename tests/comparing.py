"""Helpers for comparing a job's output with its reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_duckdb(query: str, feed_dir: str) -> pa.Table:
    """Run a query in DuckDB with every feed in `feed_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(feed_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _sort_key(row: dict) -> list[str]:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats + [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, tolerating rounding error in sums of doubles."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatched = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, feed_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's result, and return the row count."""
    expected = run_duckdb(query, feed_dir)
    schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        result.schema.simpleString() == schema
    ), f"{result.schema.simpleString()} != {schema}"
    assert_same_rows(result.toArrow().to_pylist(), expected.to_pylist())
    return expected.num_rows


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or the given columns as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of records written by each shuffle in its final plan."""

    def collect_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        children = (node.children().apply(n) for n in range(node.children().size()))
        counts = [count for child in children for count in collect_counts(child)]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return counts

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())
