"""Helpers for combining and labelling boolean conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, lit, nullif, when


def as_column(value: Column | str) -> Column:
    """Accept a column or a column name, as Spark's built-in functions do, and return a ``Column``."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all columns are non-null, which is required for a composite join key to match."""
    return all_of(isnotnull(name) for name in columns)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise``. Later conditions are not evaluated."""
    return coalesce(
        *(when(condition, label) for label, condition in cases.items()), lit(otherwise)
    )


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or null if there are none."""
    return nullif(
        concat_ws(",", *(when(condition, label) for label, condition in cases.items())),
        lit(""),
    )
