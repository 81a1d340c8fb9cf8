"""Dimension lookups for facts. All use left joins, so unmatched keys produce nulls and no facts are dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.skew import salted_join
from starloom.schemas import ADDRESS_COLUMNS


def with_dates(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``dob_date``, ``registered_date`` and ``registered_on_weekend``."""
    birth_dates = calendar.selectExpr(
        "date_key AS dob_date_key", "full_date AS dob_date"
    )
    registration_dates = calendar.selectExpr(
        "date_key AS reg_date_key",
        "full_date AS registered_date",
        "is_weekend AS registered_on_weekend",
    )
    with_birth_date = adaptive_broadcast_join(
        facts, birth_dates, ["dob_date_key"], "left", ["registration_id"]
    )
    return adaptive_broadcast_join(
        with_birth_date,
        registration_dates,
        ["reg_date_key"],
        "left",
        ["registration_id"],
    )


def with_address(
    facts: DataFrame,
    locations: DataFrame,
    columns: Sequence[str] = ADDRESS_COLUMNS,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` from the location dimension. See :func:`~starloom.operators.skew.salted_join` for ``count_in``."""
    location_lookup = locations.select("location_key", *columns)
    return salted_join(
        facts, location_lookup, ["location_key"], "left", ["registration_id"], count_in
    )
