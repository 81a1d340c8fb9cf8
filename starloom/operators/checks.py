"""Batch-level data quality checks: rule violation counts, key uniqueness and SQL assertions."""

from collections.abc import Mapping, Sequence
from functools import partial
from numbers import Number
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, count_if, lit

from starloom.session import run_in_parallel

# String values treated as true in an assertion result.
TRUTHY_STRINGS = ("true", "t", "1")


class AssertionResult(NamedTuple):
    """An assertion's outcome: passed, failed, no_rows or error. ``detail`` is the returned value or error message."""

    check_name: str
    outcome: str
    detail: str | None

    @property
    def passed(self) -> bool:
        """Whether the assertion passed."""
        return self.outcome == "passed"


def count_violations(
    df: DataFrame,
    batch_cols: Sequence[str],
    key_col: str,
    rules: Mapping[str, Column],
    row_hash: Column | None = None,
) -> DataFrame:
    """Count ``records``, ``repeated_keys`` and the rows matching each rule (one column per rule) for each batch.

    Null counts as a single key value. All counts come from one scan, so no check can mask another. If
    ``row_hash`` is given, the result also includes an order-independent ``checksum``.
    """
    hashes = {} if row_hash is None else {"checksum": row_hash}
    per_key_df = df.groupBy(*batch_cols, key_col).agg(
        count("*").alias("_holders"),
        *(count_if(rule).alias(name) for name, rule in rules.items()),
        *(bit_xor(hash_expr).alias(name) for name, hash_expr in hashes.items()),
    )
    return per_key_df.groupBy(*batch_cols).agg(
        coalesce(F.sum("_holders"), lit(0)).alias("records"),
        count_if(col("_holders") > 1).alias("repeated_keys"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in rules),
        *(bit_xor(name).alias(name) for name in hashes),
    )


def run_assertions(
    spark: SparkSession, assertions: Mapping[str, str]
) -> list[AssertionResult]:
    """Run named SELECT statements in parallel against the session's views, checking only the first cell of each."""
    return run_in_parallel(
        spark,
        *(
            partial(_run_assertion, spark, name, sql)
            for name, sql in assertions.items()
        ),
    )


def _run_assertion(spark: SparkSession, name: str, sql: str) -> AssertionResult:
    # Only queries are valid inside parentheses, so DDL and DML statements fail to parse.
    query = "(\n" + sql.rstrip("; \t\r\n") + "\n)"
    try:
        row = spark.sql(query).first()
    except Py4JJavaError as error:
        return AssertionResult(
            name, "error", str(error.java_exception).partition("\n")[0]
        )
    except (PySparkException, ValueError, OverflowError) as error:
        return AssertionResult(name, "error", str(error).strip().partition("\n")[0])
    if row is None:
        return AssertionResult(name, "no_rows", None)
    value = row[0]
    passed = value == 1 if isinstance(value, Number) else value in TRUTHY_STRINGS
    return AssertionResult(name, "passed" if passed else "failed", repr(value))
