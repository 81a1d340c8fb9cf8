"""DuckDB batch queries over the exported tables that give the expected final output of the streaming jobs."""

from starloom.functions.duckdb_sql import (
    ADDRESS_COLUMNS,
    IS_VALID_USER,
    HAS_ADDRESS,
    MISSING_REQUIRED_FIELDS,
    is_blank,
)
from starloom.plans.warehouse.duckdb_sql import (
    BACKFILLED_FACTS,
    VALID_RECORDS,
    upserted_users_sql,
)

_CALLS = """
SELECT DISTINCT response_id, requested_at, elapsed_ms, http_status, coalesce(http_status >= 400, true) AS failed,
       CASE WHEN contains(url, '://') THEN split_part(substr(url, strpos(url, '://') + 3), '/', 1) ELSE '' END AS host
FROM api_responses
"""

ERROR_RATES = f"""
SELECT host, time_bucket(INTERVAL 5 MINUTES, requested_at) - to_minutes(back) AS window_start,
       count(*) AS responses, count(*) FILTER (failed) AS failures, avg(failed::INT) AS failure_rate,
       avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM ({_CALLS}), (VALUES (0), (5), (10)) AS steps (back) GROUP BY host, window_start
"""

OUTAGES = f"""
WITH failures AS (
    SELECT *, coalesce(requested_at - lag(requested_at) OVER timeline > INTERVAL 6 MINUTES, true) AS opens
    FROM ({_CALLS}) WHERE failed WINDOW timeline AS (PARTITION BY host ORDER BY requested_at)
)
SELECT host, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS failures,
       count(*) FILTER (http_status IS NULL) AS unanswered
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY requested_at) AS outage FROM failures)
GROUP BY host, outage
"""

USERS_WITH_FACTS = f"""
SELECT user_uuid, username, email, updated_at, created_at AS fact_created_at, age_at_registration
FROM ({upserted_users_sql(VALID_RECORDS, "run_date::TIMESTAMP")})
LEFT JOIN (
    SELECT user_uuid, created_at, age_at_registration FROM fact_user_registrations
    QUALIFY row_number() OVER (PARTITION BY user_uuid ORDER BY registration_id) = 1
    UNION ALL
    SELECT user_uuid, created_at, age_at_registration FROM ({BACKFILLED_FACTS})
) USING (user_uuid)
"""

USERS_AFTER_UPSERT = upserted_users_sql(
    f"FROM landed_users WHERE NOT {is_blank('uuid')} AND NOT {MISSING_REQUIRED_FIELDS} AND {IS_VALID_USER}",
    "extracted_at",
)

# The record ID emitted with a new address depends on arrival order, so this lists only the candidate addresses.
UNKNOWN_ADDRESSES = f"""
SELECT DISTINCT {ADDRESS_COLUMNS} FROM landed_users ANTI JOIN dim_locations USING ({ADDRESS_COLUMNS}) WHERE {HAS_ADDRESS}
"""

REDELIVERED_USERS = """
SELECT DISTINCT deletion_id, record_id, user_uuid, requested_at, run_date, extracted_at
FROM user_deletions JOIN landed_users ON uuid = user_uuid
WHERE extracted_at BETWEEN requested_at AND requested_at + INTERVAL 7 DAYS
"""
