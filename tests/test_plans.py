"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from starloom.jobs import discover_jobs
from starloom.plans.ingest.payload import landed_users
from starloom.plans.quality.gate import batch_faults
from starloom.plans.warehouse.backfill import star_rejection_rules
from starloom.plans.warehouse.batch import row_hash
from starloom.sources.catalog import read_table
from tests.comparing import run_query, get_physical_plan, count_shuffled_rows


@pytest.fixture
def plan(spark, data_dirs, as_if_large):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield lambda job: get_physical_plan(discover_jobs()[job](spark, data_dirs["small"]))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", read_schema)
    }


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("registrations_by_year", "reg_date_key age_at_registration date_key year"),
        ("top_cities_per_country", "location_key country state city"),
        ("approx_age_quantiles", "nationality dob_date registered_date"),
        ("coercion_losses", "run_date response_id http_status body"),
    ],
)
def test_job_prunes_unused_columns(plan, job, columns):
    assert get_scanned_columns(plan(job)) == set(columns.split())


def test_status_filter_is_pushed_down_and_parsing_stays_in_jvm(plan):
    physical_plan = plan("coercion_losses")
    assert "LessThan(http_status,400)" in physical_plan and not re.search(
        "Python|Arrow", physical_plan
    )


def test_only_duplicate_response_bodies_are_shuffled(spark, data_dirs):
    records_df = landed_users(read_table(spark, data_dirs["large"], "api_responses"))
    duplicates_sql = "SELECT response_id FROM api_responses WHERE http_status < 400 GROUP BY 1 HAVING count(*) > 1"
    assert (
        count_shuffled_rows(records_df, carrying="body")
        == len(run_query(data_dirs["large"], duplicates_sql))
        > 0
    )
    assert not re.search("Python|Arrow", get_physical_plan(records_df))


def test_quality_gate_constraints_and_checksum_share_one_scan(spark, data_dirs):
    records_df = read_table(spark, data_dirs["small"], "landed_users")
    violations_df = batch_faults(
        records_df,
        "run_date",
        also=star_rejection_rules(),
        row_hash=row_hash(records_df),
    )
    assert get_physical_plan(violations_df).count("FileScan") == 1


def test_reconciliation_scans_landed_users_once(plan):
    assert len(re.findall("FileScan.*landed_users", plan("load_reconciliation"))) == 1


def test_erasure_backlog_shuffles_only_users_with_deletion_requests(
    spark, data_dirs, as_if_large
):
    ((request_count,),) = run_query(
        data_dirs["sample"], "SELECT count(*) FROM user_deletions"
    )
    assert (
        count_shuffled_rows(
            discover_jobs()["erasure_backlog"](spark, data_dirs["sample"]),
            carrying="user_uuid",
        )
        < 7 * request_count
    )


@pytest.mark.parametrize("job", ["constraint_precheck", "date_plausibility_audit"])
def test_row_level_audits_do_not_shuffle(plan, job):
    assert "Exchange" not in plan(job)


@pytest.mark.parametrize(
    "job",
    [
        "conflict_probe",
        "foreign_key_orphans",
        "geography_rollup",
        "load_reconciliation",
        "user_relocations",
    ],
)
def test_unbounded_tables_avoid_broadcast_and_single_partition(plan, job):
    assert not re.search("BroadcastExchange|SinglePartition", plan(job))


def test_top_cities_uses_partial_window_group_limit(plan):
    assert re.search("WindowGroupLimit.*Partial", plan("top_cities_per_country"))
