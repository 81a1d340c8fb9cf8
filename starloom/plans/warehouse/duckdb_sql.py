"""Expected results of the warehouse jobs, expressed as DuckDB SQL over the exported tables."""

from starloom.functions.duckdb_sql import (
    ADDRESS_COLUMNS,
    ATTRIBUTE_COLUMNS,
    BIRTH_DATE,
    IS_VALID_LOCATION,
    IS_VALID_USER,
    HAS_ADDRESS,
    HAS_MALFORMED_DATE,
    MISSING_REQUIRED_FIELDS,
    LOCATION_RULES,
    REGISTRATION_DATE,
    is_blank,
    normalize_text,
    years_between,
)
from starloom.plans.ingest.duckdb_sql import FLAT_USERS

_TODAY = "DATE '2026-07-01'"
_IN_RANGE = "BETWEEN DATE '2006-01-01' AND DATE '2026-12-31'"
_PASSES_GATE = f"count(*) = count(DISTINCT uuid) AND NOT bool_or({is_blank('uuid')} OR {MISSING_REQUIRED_FIELDS} OR {HAS_MALFORMED_DATE})"


def _valid_runs_sql(condition: str) -> str:
    return f"""
    SELECT * FROM landed_users
    WHERE run_date IN (
        SELECT run_date FROM landed_users GROUP BY run_date HAVING {_PASSES_GATE} AND bool_and({condition})
    )
    """


def _missing_dates_sql(first: str, last: str) -> str:
    return f"""
    SELECT epoch(d)::BIGINT AS date_key, d::DATE AS full_date, year(d)::INT AS year, month(d)::INT AS month,
           day(d)::INT AS day, quarter(d)::INT AS quarter, rpad(dayname(d), 9, ' ') AS day_of_week,
           dayname(d) LIKE 'S%' AS is_weekend
    FROM (SELECT unnest(generate_series({first}, {last}, INTERVAL 1 DAY)) AS d)
    WHERE d::DATE NOT IN (SELECT stored.full_date FROM dim_dates stored)
    """


def _new_locations_sql(records_sql: str) -> str:
    return f"""
    SELECT (SELECT coalesce(max(stored.location_key), 0) FROM dim_locations stored)
               + row_number() OVER (ORDER BY run_date, uuid) AS location_key,
           street_number, street_name, city, state, country, postcode,
           latitude::DECIMAL(9, 6) AS latitude, longitude::DECIMAL(9, 6) AS longitude,
           timezone_offset, timezone_desc, run_date AS loaded_on
    FROM (
        FROM ({records_sql}) ANTI JOIN dim_locations USING ({ADDRESS_COLUMNS})
        QUALIFY NOT {HAS_ADDRESS} OR row_number() OVER (PARTITION BY {ADDRESS_COLUMNS} ORDER BY run_date, uuid) = 1
    )
    """


VALID_RECORDS = _valid_runs_sql(
    f"{IS_VALID_USER} AND {IS_VALID_LOCATION} AND {BIRTH_DATE} IS NOT NULL AND {REGISTRATION_DATE} IS NOT NULL"
)

TABLE_COLUMNS = "\nUNION ALL\n".join(
    f"""
    SELECT '{table}' AS table_name, column_name, (row_number() OVER ())::INT AS position,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           (SELECT count(*) FROM {table} WHERE {table in ("dim_users", "dim_dates")}) AS row_count
    FROM (DESCRIBE {table})
    """
    for table in (
        "staging_users",
        "dim_users",
        "dim_locations",
        "dim_dates",
        "fact_user_registrations",
    )
)

USERS_AFTER_UPSERT = f"""
WITH batch AS (SELECT * FROM staging_users WHERE {IS_VALID_USER})
SELECT uuid AS user_uuid, coalesce(stored_name, username) AS username, {ATTRIBUTE_COLUMNS}, {_TODAY}::TIMESTAMP AS updated_at,
       CASE WHEN stored_name IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM batch LEFT JOIN (SELECT user_uuid AS uuid, username AS stored_name FROM dim_users) USING (uuid)
UNION ALL
SELECT *, 'kept' FROM dim_users WHERE user_uuid NOT IN (SELECT uuid FROM batch)
"""

LOCATIONS_AFTER_LOAD = f"""
SELECT location_key, location_key AS stored_key, * EXCLUDE (location_key) FROM dim_locations
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_on)
FROM ({_new_locations_sql(f"SELECT *, {_TODAY} AS run_date FROM staging_users WHERE {IS_VALID_LOCATION}")})
"""

FILLED_CALENDAR = f"""
SELECT *, false AS is_new FROM dim_dates
UNION ALL
SELECT *, true FROM ({_missing_dates_sql("DATE '2006-01-01'", "DATE '2026-12-31'")})
"""

_SOURCE_DATES = f"(SELECT unnest([{BIRTH_DATE}, {REGISTRATION_DATE}]) AS delivered FROM landed_users)"
MISSING_ARCHIVE_DATES = _missing_dates_sql(
    f"(SELECT min(delivered) FROM {_SOURCE_DATES})",
    f"(SELECT max(delivered) FROM {_SOURCE_DATES})",
)

FACTS_AFTER_LOAD = f"""
WITH days AS (SELECT full_date, min(date_key) AS date_key FROM ({FILLED_CALENDAR}) GROUP BY full_date),
addresses AS (SELECT {ADDRESS_COLUMNS}, min(location_key) AS location_key FROM ({LOCATIONS_AFTER_LOAD}) GROUP BY ALL),
candidates AS (
    SELECT uuid, {ADDRESS_COLUMNS}, {BIRTH_DATE} AS born, {REGISTRATION_DATE} AS registered FROM staging_users
    WHERE {IS_VALID_USER} AND {IS_VALID_LOCATION} AND uuid NOT IN (SELECT user_uuid FROM fact_user_registrations)
)
SELECT (SELECT coalesce(max(stored.registration_id), 0) FROM fact_user_registrations stored)
           + row_number() OVER (ORDER BY uuid) AS registration_id,
       uuid AS user_uuid, location_key, {ADDRESS_COLUMNS}, birth.date_key AS dob_date_key, signup.date_key AS reg_date_key,
       {years_between("born", "registered")} AS age_at_registration, {years_between("born", _TODAY)} AS current_age,
       age_at_registration AS registered_years, {_TODAY}::TIMESTAMP AS created_at, true AS is_new
FROM candidates JOIN addresses USING ({ADDRESS_COLUMNS})
JOIN days birth ON birth.full_date = born JOIN days signup ON signup.full_date = registered
UNION ALL BY NAME
SELECT *, false AS is_new FROM fact_user_registrations
"""

RUN_LEDGER = f"""
WITH records AS MATERIALIZED ({FLAT_USERS}),
runs AS (
    SELECT run_date, count(*) AS size, {_PASSES_GATE} AS passed,
           passed AND bool_and({IS_VALID_USER}) AS users_load, passed AND bool_and({IS_VALID_LOCATION}) AS locations_load
    FROM records GROUP BY run_date
),
judged AS (SELECT * RENAME (run_date AS loaded_on) FROM records JOIN runs USING (run_date))
SELECT run_date, coalesce(size, 0) AS records,
       CASE WHEN size IS NULL THEN 'empty' WHEN NOT passed THEN 'blocked'
            WHEN users_load AND locations_load THEN 'loaded' ELSE 'failed' END AS outcome,
       (SELECT count(*) FROM dim_users) + (
           SELECT count(DISTINCT uuid) FROM judged ANTI JOIN dim_users ON uuid = user_uuid
           WHERE loaded_on <= run_date AND users_load
       ) AS user_rows,
       (SELECT count(*) FROM dim_locations) + (
           SELECT count(DISTINCT ({ADDRESS_COLUMNS})) FILTER ({HAS_ADDRESS}) + count(*) FILTER (NOT {HAS_ADDRESS})
           FROM judged ANTI JOIN dim_locations USING ({ADDRESS_COLUMNS}) WHERE loaded_on <= run_date AND locations_load
       ) AS location_rows,
       CASE WHEN EXISTS (FROM judged WHERE loaded_on <= run_date AND passed)
            THEN (SELECT count(*) FROM ({FILLED_CALENDAR})) ELSE (SELECT count(*) FROM dim_dates) END AS date_rows,
       (SELECT count(*) FROM fact_user_registrations) + (
           SELECT count(DISTINCT uuid) FROM judged ANTI JOIN fact_user_registrations ON uuid = user_uuid
           WHERE loaded_on <= run_date AND users_load AND locations_load AND {HAS_ADDRESS}
             AND {BIRTH_DATE} IN (SELECT full_date FROM ({FILLED_CALENDAR}))
             AND {REGISTRATION_DATE} IN (SELECT full_date FROM ({FILLED_CALENDAR}))
       ) AS fact_rows
FROM (SELECT DISTINCT run_date FROM api_responses) LEFT JOIN runs USING (run_date)
"""

REJECTED_RECORDS = f"""
SELECT record_id, run_date, uuid,
       CASE WHEN {is_blank("uuid")} THEN 'blank_uuid'
            WHEN {BIRTH_DATE} IS NULL OR {REGISTRATION_DATE} IS NULL THEN 'invalid_date'
            WHEN NOT {HAS_ADDRESS} THEN 'incomplete_address'
            WHEN {BIRTH_DATE} NOT {_IN_RANGE} THEN 'birth_outside_calendar'
            WHEN {REGISTRATION_DATE} NOT {_IN_RANGE} THEN 'registration_outside_calendar' END AS reason,
       EXISTS (FROM fact_user_registrations WHERE user_uuid = uuid) AS has_fact
FROM landed_users WHERE reason IS NOT NULL
"""

RECOVERED_FACTS = f"""
SELECT uuid AS user_uuid, record_id, {ADDRESS_COLUMNS}, born AS dob_date, registered AS registered_date,
       {years_between("born", "registered")} AS age_at_registration, {years_between("born", _TODAY)} AS current_age,
       {years_between("registered", _TODAY)} AS registered_years
FROM (
    SELECT *, {BIRTH_DATE} AS born, {REGISTRATION_DATE} AS registered FROM landed_users
    WHERE NOT {is_blank("uuid")} AND {HAS_ADDRESS} AND born IS NOT NULL AND registered IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY run_date, record_id) = 1
)
WHERE (born NOT {_IN_RANGE} OR registered NOT {_IN_RANGE})
  AND uuid NOT IN (SELECT stored.user_uuid FROM fact_user_registrations stored)
"""

MERGE_ACTIONS = f"""
SELECT uuid, CASE WHEN uuid IN (SELECT user_uuid FROM dim_users) THEN 'update' ELSE 'insert' END AS user_action,
       CASE WHEN NOT {HAS_ADDRESS} THEN 'incomplete' WHEN location_key IS NOT NULL THEN 'match'
            WHEN uuid = min(uuid) OVER (PARTITION BY {ADDRESS_COLUMNS}) THEN 'insert' ELSE 'shared' END AS location_action,
       location_key, uuid IN (SELECT user_uuid FROM fact_user_registrations) AS fact_exists
FROM staging_users
LEFT JOIN (SELECT {ADDRESS_COLUMNS}, min(location_key) AS location_key FROM dim_locations GROUP BY ALL) USING ({ADDRESS_COLUMNS})
"""

NEW_ADDRESS_KEYS = f"""
SELECT (SELECT coalesce(max(stored.location_key), 0) FROM dim_locations stored)
           + row_number() OVER (ORDER BY min(run_date), {ADDRESS_COLUMNS}) AS location_key,
       {ADDRESS_COLUMNS}, min(run_date) AS first_run_date
FROM landed_users ANTI JOIN dim_locations USING ({ADDRESS_COLUMNS})
WHERE {HAS_ADDRESS} GROUP BY {ADDRESS_COLUMNS}
"""

USERS_AFTER_DELETIONS = """
SELECT user_uuid, username, min(registration_id) AS registration_id
FROM (SELECT * FROM dim_users FULL JOIN fact_user_registrations USING (user_uuid))
ANTI JOIN user_deletions USING (user_uuid)
GROUP BY ALL
"""


def upserted_users_sql(records_sql: str, updated_at: str) -> str:
    """Build SQL for the user dimension after upserting the records in ``run_date``, ``record_id`` order."""
    return f"""
    WITH applied AS (
        SELECT uuid, first(username) OVER (PARTITION BY uuid ORDER BY run_date, record_id) AS first_name_used,
               {ATTRIBUTE_COLUMNS}, {updated_at} AS updated_at
        FROM ({records_sql}) QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY run_date DESC, record_id DESC) = 1
    )
    SELECT uuid AS user_uuid, coalesce(username, first_name_used) AS username, {ATTRIBUTE_COLUMNS}, updated_at
    FROM applied LEFT JOIN (SELECT user_uuid AS uuid, username FROM dim_users) USING (uuid)
    UNION ALL
    SELECT * FROM dim_users WHERE user_uuid NOT IN (SELECT uuid FROM applied)
    """


USERS_AFTER_BACKFILL = upserted_users_sql(
    _valid_runs_sql(IS_VALID_USER), "run_date::TIMESTAMP"
)

BACKFILLED_LOCATIONS = _new_locations_sql(_valid_runs_sql(IS_VALID_LOCATION))

BACKFILLED_FACTS = f"""
SELECT uuid AS user_uuid, {ADDRESS_COLUMNS}, born AS dob_date, registered AS registered_date,
       {years_between("born", "registered")} AS age_at_registration, {years_between("born", "run_date")} AS current_age,
       age_at_registration AS registered_years, run_date::TIMESTAMP AS created_at
FROM (SELECT *, {BIRTH_DATE} AS born, {REGISTRATION_DATE} AS registered FROM ({VALID_RECORDS}))
WHERE {HAS_ADDRESS} AND born {_IN_RANGE} AND registered {_IN_RANGE}
  AND uuid NOT IN (SELECT stored.user_uuid FROM fact_user_registrations stored)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY run_date) = 1
"""

CHANGED_VALUES = "\nUNION ALL\n".join(f"""
    SELECT user_uuid, '{name}' AS column_name, stored.{name} AS old_value, staged.{name} AS new_value,
           CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared'
                ELSE 'changed' END AS change_kind,
           {name != "username"} AS overwritten
    FROM dim_users stored JOIN staging_users staged ON user_uuid = uuid WHERE old_value IS DISTINCT FROM new_value
    """ for name in ["username", *ATTRIBUTE_COLUMNS.split(", ")])

USER_VERSIONS = f"""
WITH snapshots AS (
    SELECT uuid, run_date, {ATTRIBUTE_COLUMNS} FROM landed_users WHERE NOT {is_blank("uuid")}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY uuid, run_date)
), openings AS (
    SELECT * FROM snapshots
    QUALIFY [{ATTRIBUTE_COLUMNS}] IS DISTINCT FROM lag([{ATTRIBUTE_COLUMNS}]) OVER (PARTITION BY uuid ORDER BY run_date)
)
SELECT uuid AS user_uuid, (row_number() OVER timeline)::INT AS version, {ATTRIBUTE_COLUMNS},
       run_date AS valid_from, lead(run_date) OVER timeline AS valid_to
FROM openings WINDOW timeline AS (PARTITION BY uuid ORDER BY run_date)
"""

REFRESHED_AGES = f"""
SELECT registration_id, user_uuid, new_age AS current_age, new_years AS registered_years,
       new_age IS DISTINCT FROM old_age AS age_changed, new_years IS DISTINCT FROM old_years AS years_changed
FROM (
    SELECT registration_id, user_uuid, current_age AS old_age, registered_years AS old_years,
           coalesce({years_between("birth.full_date", _TODAY)}, current_age) AS new_age,
           coalesce({years_between("signup.full_date", _TODAY)}, registered_years) AS new_years
    FROM fact_user_registrations
    LEFT JOIN dim_dates birth ON birth.date_key = dob_date_key
    LEFT JOIN dim_dates signup ON signup.date_key = reg_date_key
)
"""

SURVIVING_LOCATIONS = f"""
WITH grouped AS (
    SELECT location_key, min(location_key) OVER alike AS surviving_key, count(*) OVER alike AS group_size
    FROM dim_locations WHERE {HAS_ADDRESS}
    WINDOW alike AS (PARTITION BY street_number, regexp_replace({normalize_text("street_name")}, ' +', ' ', 'g'),
                                  regexp_replace({normalize_text("postcode")}, ' +', ' ', 'g'))
    UNION ALL
    SELECT location_key, min(location_key) OVER equal, count(*) OVER equal
    FROM dim_locations WHERE NOT {HAS_ADDRESS}
    WINDOW equal AS (PARTITION BY {ADDRESS_COLUMNS}, city, state, country, latitude, longitude, timezone_offset, timezone_desc)
)
SELECT *, (
    SELECT count(*) FROM fact_user_registrations fact
    WHERE fact.location_key = grouped.location_key AND fact.location_key <> surviving_key
) AS facts_moved
FROM grouped
"""

ORDER_FACTS = """
SELECT o_orderkey, customer_key, epoch(o_orderdate::DATE)::BIGINT AS date_key, o_totalprice,
       CASE WHEN o_orderdate < DATE '1998-01-01' THEN 1 ELSE 2 END AS batch
FROM orders
JOIN (SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) AS customer_key FROM customer) ON c_custkey = o_custkey
WHERE o_orderdate IS NOT NULL
"""


def _repaired_dates_sql(key: str) -> str:
    return f"""
    SELECT '{key}', count(*), count(*) FILTER (mended), count(DISTINCT {key}) FILTER (mended)
    FROM (
        SELECT {key}, {key} % 86400 = 0 AND {key} BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '9999-12-31')
                      AND {key} NOT IN (SELECT epoch(full_date) FROM dim_dates) AS mended
        FROM fact_user_registrations ANTI JOIN dim_dates ON {key} = date_key WHERE {key} IS NOT NULL
    )
    """


REPAIRED_ORPHANS = f"""
SELECT 'user_uuid' AS column_name, count(*) AS orphaned_facts, count(uuid) AS mended_facts,
       count(DISTINCT uuid) AS restored_rows
FROM fact_user_registrations ANTI JOIN dim_users USING (user_uuid)
LEFT JOIN (
    SELECT uuid FROM landed_users WHERE {IS_VALID_USER} AND NOT {is_blank("uuid")} AND NOT {MISSING_REQUIRED_FIELDS}
    EXCEPT SELECT user_uuid FROM user_deletions
) ON uuid = user_uuid
UNION ALL
SELECT 'location_key', count(location_key), 0, 0
FROM fact_user_registrations ANTI JOIN dim_locations USING (location_key)
UNION ALL {_repaired_dates_sql("dob_date_key")}
UNION ALL {_repaired_dates_sql("reg_date_key")}
"""

UNREACHABLE_LOCATIONS = f"""
SELECT * FROM dim_locations ANTI JOIN fact_user_registrations USING (location_key) WHERE NOT {HAS_ADDRESS}
"""

INITIAL_LOAD_FACTS = f"""
WITH dim_locations AS (FROM main.dim_locations LIMIT 0), dim_dates AS (FROM main.dim_dates LIMIT 0),
fact_user_registrations AS (FROM main.fact_user_registrations LIMIT 0)
SELECT * EXCLUDE ({ADDRESS_COLUMNS}, is_new) FROM ({FACTS_AFTER_LOAD})
"""

RECOVERED_USERS = f"""
WITH judged AS (
    SELECT *, {BIRTH_DATE} AS born, {REGISTRATION_DATE} AS registered,
           NOT ({is_blank("uuid")} OR {MISSING_REQUIRED_FIELDS}) AND {IS_VALID_USER} AND {IS_VALID_LOCATION}
               AND born IS NOT NULL AND registered IS NOT NULL
               AND record_id = min(record_id) OVER (PARTITION BY run_date, uuid) AS sound
    FROM landed_users
), loaded AS (
    SELECT *, bool_or(NOT sound) OVER (PARTITION BY run_date) AS late,
           CASE WHEN late THEN TIMESTAMP '2026-07-01 09:30:00' ELSE run_date::TIMESTAMP END AS loaded_at
    FROM judged QUALIFY sound
), users AS (
    SELECT uuid AS user_uuid, first(username ORDER BY late, run_date) AS username,
           last(email ORDER BY run_date) AS email, last(loaded_at ORDER BY run_date) AS updated_at
    FROM loaded GROUP BY uuid HAVING bool_or(late)
), facts AS (
    FROM (
        SELECT user_uuid, created_at, current_age, 0 AS pass, registration_id AS place FROM fact_user_registrations
        UNION ALL
        SELECT uuid, loaded_at, {years_between("born", "loaded_at::DATE")}, 1 + late::INT, epoch(run_date)::BIGINT
        FROM loaded WHERE {HAS_ADDRESS} AND born {_IN_RANGE} AND registered {_IN_RANGE}
    ) QUALIFY row_number() OVER (PARTITION BY user_uuid ORDER BY pass, place) = 1
)
SELECT user_uuid, coalesce(dim_users.username, users.username) AS username, users.email, users.updated_at,
       created_at AS fact_created_at, current_age
FROM users LEFT JOIN dim_users USING (user_uuid) LEFT JOIN facts USING (user_uuid)
"""

_LOCATION_FITS = f"(({' OR '.join(condition for _, rule, condition in LOCATION_RULES if rule == 'too_long')}) IS NOT TRUE)"

PUBLISHED_ROWS = f"""
WITH users AS (
    SELECT uuid AS id, CASE WHEN {IS_VALID_USER} THEN 'published' ELSE 'breaks_limit' END AS outcome
    FROM (SELECT *, user_uuid AS uuid FROM dim_users)
), locations AS (
    SELECT location_key AS id,
           CASE WHEN NOT fits THEN 'breaks_limit'
                WHEN {HAS_ADDRESS} AND id > min(id) OVER (PARTITION BY {ADDRESS_COLUMNS}, fits) THEN 'duplicate'
                ELSE 'published' END AS outcome
    FROM (SELECT *, {_LOCATION_FITS} AS fits FROM dim_locations)
), days AS (
    SELECT date_key AS id, if(id > min(id) OVER (PARTITION BY full_date), 'duplicate', 'published') AS outcome
    FROM dim_dates
), facts AS (
    SELECT registration_id AS id,
           CASE WHEN NOT linked THEN 'orphan'
                WHEN id > min(id) OVER (PARTITION BY user_uuid, linked) THEN 'duplicate'
                ELSE 'published' END AS outcome
    FROM (
        SELECT *, user_uuid IN (SELECT id FROM users WHERE outcome = 'published')
            AND (location_key IS NULL OR location_key IN (SELECT id FROM locations WHERE outcome = 'published'))
            AND (dob_date_key IS NULL OR dob_date_key IN (SELECT id FROM days WHERE outcome = 'published'))
            AND (reg_date_key IS NULL OR reg_date_key IN (SELECT id FROM days WHERE outcome = 'published')) AS linked
        FROM fact_user_registrations
    )
)
SELECT 'dim_users' AS table_name, id AS row_key, outcome FROM users
UNION ALL SELECT 'dim_locations', id::VARCHAR, outcome FROM locations
UNION ALL SELECT 'dim_dates', id::VARCHAR, outcome FROM days
UNION ALL SELECT 'fact_user_registrations', id::VARCHAR, outcome FROM facts
"""
