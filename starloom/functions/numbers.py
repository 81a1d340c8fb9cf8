"""Strict numeric parsing that returns null where Spark's casts would coerce invalid input or fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DecimalType

from starloom.functions.logic import as_column

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def to_integer(text: Column | str) -> Column:
    """Parse the text as a 32-bit integer, returning null if it is invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def is_number(text: Column | str) -> Column:
    """Return whether the text is numeric. A sign, decimal point, exponent and surrounding spaces are allowed."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def to_double(text: Column | str) -> Column:
    """Parse the text as a double, returning null if it is not numeric."""
    return when(is_number(text), as_column(text).try_cast("double"))


def to_decimal(text: Column | str, dtype: DecimalType) -> Column:
    """Parse the text as a decimal, rounding half away from zero; null if it is not numeric or overflows."""
    abs_val = F.abs(to_double(text))
    # Handle extreme exponents using the double value, because rescaling 1e-9999999 exactly takes seconds.
    return when(abs_val < 10.0 ** -(dtype.scale + 1), lit(0).cast(dtype)).when(
        abs_val <= 10.0 ** (dtype.precision - dtype.scale),
        as_column(text).try_cast(dtype),
    )


def overflows_decimal(text: Column | str, dtype: DecimalType) -> Column:
    """Return whether the text is a number that overflows ``dtype`` after rounding to its scale."""
    text = as_column(text)
    limit = 10.0 ** (dtype.precision - dtype.scale)
    abs_val = F.abs(text.try_cast("double"))
    # Run the expensive decimal cast only for values near the limit.
    return when(
        abs_val >= limit / 2,
        is_number(text) & ((abs_val > limit) | text.try_cast(dtype).isNull()),
    ).otherwise(False)
