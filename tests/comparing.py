"""Helpers for comparing a job's output with a reference DuckDB query over the same Parquet files."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    return connect(data_dir).sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, carrying: str) -> int:
    """Execute the query and count the rows written by shuffles whose subplan references the column ``carrying``."""

    def count_in_subtree(node) -> int:
        if "QueryStage" in node.nodeName():
            return count_in_subtree(node.plan())
        is_matching_shuffle = (
            node.nodeName() == "Exchange" and f"{carrying}#" in node.toString()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_shuffle
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the query, ignoring row order and small floating-point errors."""
    connection = connect(data_dir)
    relation = connection.sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert result_df.dtypes == list(zip(relation.columns, types, strict=True)), (
        result_df.dtypes,
        relation.columns,
        types,
    )

    actual = collect_sorted_rows(result_df)
    expected = _sort_rows(relation.fetchall())
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}; {len(missing)} missing: {missing[:3]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        floats = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if isinstance(a, float)
        ]
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in floats
        ), f"{actual_row} != {expected_row}"


def _mask_floats(row: tuple) -> tuple:
    return tuple(0.0 if isinstance(value, float) else value for value in row)


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in (*_mask_floats(row), *row)
        ],
    )
