"""Tests for the five quality gate checks, user-defined SQL assertions and column constraints."""

import pytest

from starloom.errors import QualityCheckError
from starloom.plans.quality.assertions import sql_assertions
from starloom.plans.quality.gate import enforce_quality_gate, quarantine_records
from starloom.schemas import LANDED_USERS_SCHEMA, STAR_CONSTRAINTS
from tests.builders import DAY_1, make_df, landed, user, write_tables
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    ("batch", "failed"),
    [
        ([], ["dq_staging_not_empty"]),
        ([user("  ")], ["dq_no_null_uuid"]),
        ([user("a"), user("a")], ["dq_no_duplicate_uuid"]),
        ([user(None), user(None)], ["dq_no_null_uuid", "dq_no_duplicate_uuid"]),
        ([user("a", email=" ")], ["dq_required_fields_present"]),
        ([user("a", dob_date="2008-02-29\n")], ["dq_valid_dates"]),
        (
            [user("a", last_name=None, registered_date=None)],
            ["dq_required_fields_present", "dq_valid_dates"],
        ),
    ],
)
def test_gate_reports_all_failed_checks(spark, batch, failed):
    with pytest.raises(QualityCheckError) as exc_info:
        enforce_quality_gate(make_df(spark, batch))
    assert exc_info.value.checks == failed


def test_gate_accepts_values_not_covered_by_checks(spark):
    batch = [
        user("\t"),
        user("a", dob_date="2021-02-30"),
        user("A", username=None),
        user("a ", street_name=None),
    ]
    assert enforce_quality_gate(make_df(spark, batch)).records == 4


def test_quarantine_separates_invalid_records_and_accepted_batch_passes_gate(
    spark, tmp_path
):
    records = landed(
        {
            DAY_1: [
                user("a", email=""),
                user("a"),
                user("b"),
                user(None, dob_date="x"),
                user(None),
            ]
        }
    )
    quarantine_records(
        make_df(spark, records, LANDED_USERS_SCHEMA), str(tmp_path / "out")
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/out/verdict=accepted")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/verdict=quarantined")
    assert enforce_quality_gate(accepted_df).records == 1
    expected_reasons = [
        (1, "missing_required"),
        (2, "duplicate_uuid"),
        (4, "blank_uuid,bad_date"),
        (5, "blank_uuid"),
    ]
    assert (
        collect_sorted_rows(quarantined_df, "record_id", "reasons") == expected_reasons
    )


def test_length_constraints_count_code_points_excluding_trailing_spaces(spark):
    batch = [
        user("fits", nationality="😀" * 10 + "   ", username="", latitude=None),
        user(
            "breaks",
            nationality=" " + "x" * 10,
            username=None,
            latitude="",
            longitude="1e3",
        ),
    ]
    assert collect_sorted_rows(
        STAR_CONSTRAINTS.violations(make_df(spark, batch), ["uuid"])
    ) == [
        ("breaks", "latitude", "not_numeric"),
        ("breaks", "longitude", "out_of_range"),
        ("breaks", "nationality", "too_long"),
        ("breaks", "username", "not_null"),
    ]


def run_sql_assertions(spark, folder, statements) -> list[tuple]:
    rules = [{"check_name": sql, "sql_text": sql} for sql in statements]
    data_dir = write_tables(
        folder, quality_rules=rules, staging_users=[user("a"), user("b")], dim_users=[]
    )
    return collect_sorted_rows(sql_assertions(spark, data_dir))


def test_sql_assertion_passes_only_when_first_value_is_true(spark, tmp_path):
    outcomes = {
        f"SELECT {value}": "passed"
        for value in ("true", "1", "1.0", "'true'", "'t'", "'1'", "true, false")
    }
    outcomes |= {
        f"SELECT {value}": "failed"
        for value in ("false", "2", "NULL", "'TRUE'", "'1.0'", "array(1)")
    }
    outcomes |= {
        "SELECT uuid = 'b' FROM staging_users ORDER BY uuid DESC;": "passed",
        'SELECT COUNT(DISTINCT "uuid") = 2 FROM staging_users -- a comment': "passed",
        "SELECT true FROM dim_users": "no_rows",
        "SELECT no_such_column FROM staging_users": "error",
        "SELECT 1 / (COUNT(*) - 2) FROM staging_users": "error",
        "DROP VIEW staging_users": "error",
    }
    assert run_sql_assertions(spark, tmp_path, outcomes) == sorted(
        (*outcome, False) for outcome in outcomes.items()
    )


def test_sql_assertions_report_overall_pass_and_leave_no_temp_views(spark, tmp_path):
    session = spark.newSession()
    assert run_sql_assertions(session, tmp_path, ["SELECT 1"]) == [
        ("SELECT 1", "passed", True)
    ]
    assert not session.catalog.tableExists("staging_users")
