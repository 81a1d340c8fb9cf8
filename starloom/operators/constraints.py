"""Column, unique key and foreign key constraints, which a database enforces on write but Parquet does not."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import DecimalType

from starloom.errors import DuplicateKeyError
from starloom.functions.logic import all_matching_labels, any_of, all_not_null
from starloom.functions.numbers import is_number, overflows_decimal
from starloom.operators.skew import salted_join


@dataclass(frozen=True)
class Limits:
    """Column constraints for a table.

    ``widths`` are maximum lengths in code points and ignore trailing spaces, like ``VARCHAR(n)``.
    ``decimals`` maps string columns to the decimal types they are stored as.
    """

    not_null: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    decimals: Mapping[str, DecimalType] = field(default_factory=dict)

    def __or__(self, other: "Limits") -> "Limits":
        return Limits(
            self.not_null + other.not_null,
            {**self.widths, **other.widths},
            {**self.decimals, **other.decimals},
        )

    @cached_property
    def broken(self) -> Column:
        """True if a row violates any constraint. Never null."""
        return coalesce(any_of(self._rules.values()), lit(False))

    @cached_property
    def reasons(self) -> Column:
        """A row's violations as comma-separated ``column:rule`` labels, or null if it has none."""
        return all_matching_labels(self._rules)

    def fitting(self, df: DataFrame) -> DataFrame:
        """Return the rows that satisfy all constraints."""
        return df.filter(~self.broken)

    def misfits(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate a constraint, with a ``reasons`` column."""
        return df.filter(self.broken).withColumn("reasons", self.reasons)

    def violations(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one row per constraint violation, with ``keep_cols``, ``column_name`` and ``rule``."""
        violations_df = df.select(
            *keep_cols, explode(split(self.reasons, ",")).alias("reason")
        )
        return violations_df.select(
            *keep_cols,
            substring_index("reason", ":", 1).alias("column_name"),
            substring_index("reason", ":", -1).alias("rule"),
        )

    @cached_property
    def _rules(self) -> dict[str, Column]:
        rules = {f"{name}:not_null": isnull(name) for name in self.not_null}
        for name, width in self.widths.items():
            # Check byte length first: it is cheap and short-circuits the code point count for most values.
            too_long = f"octet_length(`{name}`) > {width} AND length(rtrim(`{name}`)) > {width}"
            rules[f"{name}:too_long"] = F.expr(too_long)
        for name, decimal_type in self.decimals.items():
            rules[f"{name}:not_numeric"] = ~is_number(name)
            rules[f"{name}:out_of_range"] = overflows_decimal(name, decimal_type)
        return rules


def key_statistics(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of key uniqueness statistics. Rows with a null in the key never count as duplicates."""
    has_key = all_not_null(key_cols)
    row_count = col("count")
    metrics = {
        "total_rows": row_count,
        "null_rows": when(~has_key, row_count),
        "repeated_keys": when(has_key & (row_count > 1), 1),
        "surplus_rows": when(has_key, row_count - 1),
    }
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            *(
                coalesce(F.sum(expr), lit(0)).alias(name)
                for name, expr in metrics.items()
            )
        )
        .withColumn("is_unique", col("repeated_keys") == 0)
    )


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> int:
    """Return the row count, raising :class:`DuplicateKeyError` if any key is duplicated."""
    stats = key_statistics(df, key_cols).first()
    if not stats.is_unique:
        raise DuplicateKeyError(
            f"{stats.repeated_keys} value(s) of {', '.join(key_cols)} occur more than once"
        )
    return stats.total_rows


def find_orphans(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    row_id_col: str,
) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent. ``parent_key`` must be unique."""
    parent_keys_df = parent_df.select(col(parent_key).alias(foreign_key))
    return salted_join(
        child_df.filter(isnotnull(foreign_key)),
        parent_keys_df,
        [foreign_key],
        "left_anti",
        [row_id_col],
    )
