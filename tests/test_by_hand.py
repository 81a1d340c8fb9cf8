"""Tests for jobs on small or regularly structured tables, with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from starloom.plans.ingest.calls import retry_yield_by_host
from starloom.plans.landing.erasure import erasure_backlog
from starloom.plans.landing.retention import landing_expiry_plan
from starloom.plans.people.duplicates import identity_clusters
from starloom.plans.places.spatial import location_regions
from starloom.plans.quality.assertions import collect_assertions
from starloom.plans.quality.monitors import run_timeliness
from starloom.plans.warehouse.orders import OrderStar
from starloom.plans.warehouse.repairs import restore_missing_users
from starloom.schemas import (
    FACT_USER_REGISTRATIONS_SCHEMA,
    LANDED_USERS_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    TEXT,
    schema,
)
from starloom.sources.catalog import read_tables
from starloom.sources.landing import LandingFolder
from starloom.sources.service import CALL_LOG_SCHEMA
from starloom.sources.tables import StoredTable
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_response_body,
    make_df,
    landed,
    make_response,
    user,
    write_tables,
)
from tests.comparing import collect_sorted_rows


def test_clusters_accounts_in_chain_and_hub_topologies(spark, tmp_path):
    chain_users = [
        {
            "user_uuid": f"chain{n * 37 % 300:03}",
            "phone": f"555{n:04}",
            "cell": f"555{n + 1:04}",
        }
        for n in range(300)
    ]
    hub_users = [
        {"user_uuid": f"hub{n:04}", "email": "all@mail.example"} for n in range(3_000)
    ]
    clusters_df = identity_clusters(
        spark,
        write_tables(
            tmp_path, dim_users=[*chain_users, *hub_users, {"user_uuid": "alone"}]
        ),
    )
    assert collect_sorted_rows(
        clusters_df.groupBy("cluster_uuid", "cluster_size").count()
    ) == [
        ("alone", 1, 1),
        ("chain000", 300, 300),
        ("hub0000", 3_000, 3_000),
    ]


def test_groups_adjacent_grid_cells_into_regions(spark, tmp_path):
    cells = [(0, lon_index) for lon_index in range(300)] + [
        (50 + lat_index, lon_index) for lat_index in range(3) for lon_index in range(3)
    ]
    locations = [
        {
            "location_key": key,
            "latitude": Decimal(lat_index) / 10,
            "longitude": Decimal(lon_index) / 10,
        }
        for key, (lat_index, lon_index) in enumerate(cells)
    ]
    regions_df = location_regions(
        spark,
        write_tables(tmp_path, dim_locations=locations, fact_user_registrations=[]),
    )
    assert collect_sorted_rows(regions_df) == [(0, 300, 300, 0), (300, 9, 9, 0)]


def test_erasure_backlog_includes_retired_batches_rejected_records_and_response_bodies(
    spark, warehouse, tmp_path
):
    warehouse.ensure()
    landing = LandingFolder(spark, f"{warehouse.path}/landed_users")
    landing.land(
        make_df(
            spark,
            landed({DAY_1: [user("retired"), user("retired"), user("content")]}),
            LANDED_USERS_SCHEMA,
        )
    )
    landing.retire(DAY_1)
    warehouse.rejected_facts.append(
        make_df(spark, [{"uuid": "rejected"}], REJECTED_RECORDS_SCHEMA)
    )
    warehouse.call_log.append(
        make_df(
            spark,
            [make_response(1, make_response_body(user("logged")))],
            CALL_LOG_SCHEMA,
        )
    )
    requests = [
        {"deletion_id": day, "user_uuid": uuid, "requested_at": datetime(2026, 6, day)}
        for day, uuid in enumerate(
            ["retired", "rejected", "logged", "retired", "unknown"], 21
        )
    ]
    backlog_df = erasure_backlog(
        spark, write_tables(tmp_path / "warehouse", user_deletions=requests)
    )
    columns = [
        "user_uuid",
        "requests",
        "landed_records",
        "in_rejected_records",
        "in_response_log",
        "days_waiting",
    ]
    assert collect_sorted_rows(backlog_df, *columns) == [
        ("logged", 1, 0, False, True, 8),
        ("rejected", 1, 0, True, False, 9),
        ("retired", 2, 2, False, False, 10),
    ]


def test_expiry_plan_lists_expired_landing_files(spark, tmp_path):
    modified_days = {
        "a/users_raw_1.parquet": 27,
        "a/users_raw_2.parquet": 28,
        "a/notes.txt": 1,
        "b/users_raw_1.parquet": 1,
    }
    files = [
        {"file_path": path, "size_bytes": 5, "modified_at": datetime(2026, 6, day)}
        for path, day in modified_days.items()
    ]
    summary_df = landing_expiry_plan(
        spark, write_tables(tmp_path, landing_files=files), path=str(tmp_path / "plan")
    )
    assert collect_sorted_rows(summary_df) == [
        ("a", 1, 5, 1, 5, 1),
        ("b", 1, 5, 0, 0, 0),
    ]
    expired_df = StoredTable(spark, tmp_path / "plan", schema(file_path=TEXT)).read()
    assert collect_sorted_rows(expired_df) == [
        ("a/users_raw_1.parquet",),
        ("b/users_raw_1.parquet",),
    ]


def test_rejected_orders_are_logged_with_reason(spark, tmp_path):
    day = datetime(1995, 1, 1)
    order_values = [
        (7, day),
        (7, None),
        (7, datetime(1996, 1, 1)),
        (None, day),
        (8, day),
    ]
    orders = [
        {"o_orderkey": key, "o_custkey": customer_key, "o_orderdate": order_date}
        for key, (customer_key, order_date) in enumerate(order_values)
    ]
    data_dir = write_tables(tmp_path, customer=[{"c_custkey": 7}], orders=orders)
    (customers, orders), star = read_tables(
        spark, data_dir, "customer", "orders"
    ), OrderStar(spark, tmp_path / "star")
    star.add_customers(customers)
    star.cover_dates(orders.filter("o_orderkey = 0"))
    star.add_orders(orders, batch=1)
    assert collect_sorted_rows(star.facts.read(), "o_orderkey", "customer_key") == [
        (0, 1)
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            star.rejected.read(), "o_orderkey", "reason"
        )
    ]
    assert reasons == [
        "no_order_date",
        "outside_calendar",
        "no_customer",
        "unknown_customer",
    ]


def test_restores_missing_user_from_latest_valid_record_unless_deleted(
    spark, warehouse
):
    facts = [
        {"registration_id": key, "user_uuid": uuid}
        for key, uuid in enumerate(["lost", "left", "unseen"])
    ]
    warehouse.facts.append(make_df(spark, facts, FACT_USER_REGISTRATIONS_SCHEMA))
    users_by_date = {
        DAY_1: [user("lost", phone="1"), user("left"), user("factless")],
        DAY_2: [user("lost", phone="2")],
        DAY_3: [user("lost", phone="3", email=" ")],
    }
    restore_missing_users(
        warehouse,
        make_df(spark, landed(users_by_date), LANDED_USERS_SCHEMA),
        spark.sql("SELECT 'left' AS user_uuid"),
    )
    assert collect_sorted_rows(
        warehouse.users.read(), "user_uuid", "phone", "updated_at"
    ) == [("lost", "2", datetime(2026, 6, 9))]


def test_summarizes_retry_outcomes_by_host(spark, tmp_path):
    attempts = [(1, 1, 200), (2, 1, 503), (2, 2, 200), (3, 1, None), (3, 2, 500)]
    responses = [
        make_response(
            response_id,
            make_response_body(user("a")),
            request_id=request_id,
            attempt=attempt,
            http_status=status,
        )
        for response_id, (request_id, attempt, status) in enumerate(attempts)
    ]
    result_df = retry_yield_by_host(
        spark, write_tables(tmp_path, api_responses=responses + responses[:2])
    )
    assert collect_sorted_rows(result_df) == [
        (date(2026, 6, 8), "users.example", 3, 5, 1, 1, 1, 300)
    ]


def test_classifies_runs_as_on_time_overran_or_late(spark, tmp_path):
    extract_times = {
        DAY_1: [(8, 1, 0), (8, 3, 0)],
        DAY_2: [(9, 1, 0), (9, 3, 1)],
        DAY_3: [(12, 0, 0)],
    }
    records = landed(
        {
            day: [
                user("a", extracted_at=datetime(2026, 6, *time_parts))
                for time_parts in extract_times[day]
            ]
            for day in extract_times
        }
    )
    result_df = run_timeliness(
        spark, write_tables(tmp_path, landed_users=records)
    ).drop("started_at", "finished_at")
    assert collect_sorted_rows(result_df) == [
        (DAY_1, 2, 0, 0, "on_time"),
        (DAY_2, 2, 0, 1, "overran"),
        (DAY_3, 1, 2, 0, "late"),
    ]


def test_collect_assertions_has_no_row_limit(spark):
    rules_df = spark.range(10_001).selectExpr(
        "string(id) AS check_name", "'SELECT true' AS sql_text"
    )
    assert len(collect_assertions(rules_df)) == 10_001
