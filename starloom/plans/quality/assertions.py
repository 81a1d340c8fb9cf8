"""User-defined SQL assertions, stored in a table, that extend the quality gate without code changes."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.checks import AssertionResult, run_assertions
from starloom.session import create_child_session
from starloom.sources.catalog import read_table
from starloom.sources.literals import create_arrow_dataframe

log = logging.getLogger(__name__)

VISIBLE_TABLES = ("staging_users", "dim_users")

_ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def collect_assertions(rules: DataFrame) -> dict[str, str]:
    """Collect a rules table into a mapping from ``check_name`` to ``sql_text``."""
    return dict(rules.select("check_name", "sql_text").toLocalIterator())


def check_assertions(
    spark: SparkSession,
    assertions: Mapping[str, str],
    table_reader: Callable[[SparkSession, str], DataFrame],
) -> list[AssertionResult]:
    """Run the assertions and log the value or error of each one that does not pass.

    They run in an isolated session whose only views are the ``VISIBLE_TABLES``, loaded by ``table_reader``.
    """
    session = create_child_session(spark, _ANSI_SQL_SETTINGS)
    for name in VISIBLE_TABLES:
        table_reader(session, name).createTempView(name)
    results = run_assertions(session, assertions)
    for result in results:
        if not result.passed:
            log.warning("check %s: %s (%s)", *result)
    return results


def sql_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-defined quality rules against the staged batch and the user dimension."""
    assertions = collect_assertions(read_table(spark, data_dir, "quality_rules"))
    results = check_assertions(
        spark, assertions, lambda session, name: read_table(session, data_dir, name)
    )
    gate_passed = all(result.passed for result in results)
    return create_arrow_dataframe(
        spark,
        [(result.check_name, result.outcome, gate_passed) for result in results],
        "check_name string, outcome string, gate_passed boolean",
    )
