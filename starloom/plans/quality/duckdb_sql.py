"""DuckDB reference queries for the data quality jobs, run against the exported tables."""

from starloom.functions.duckdb_sql import (
    ADDRESS_COLUMNS,
    ATTRIBUTE_COLUMNS,
    BIRTH_DATE,
    HAS_ADDRESS,
    HAS_MALFORMED_DATE,
    MISSING_REQUIRED_FIELDS,
    LOCATION_RULES,
    REGISTRATION_DATE,
    USER_RULES,
    is_blank,
    normalize_text,
    years_between,
)

_DAYS = """
SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM landed_users
"""

VIOLATIONS_BY_RUN = f"""
SELECT run_date, count(*) AS records,
       count(*) FILTER ({is_blank("uuid")}) AS blank_uuids,
       count(*) FILTER (delivery = 2) AS repeated_uuids,
       count(*) FILTER ({MISSING_REQUIRED_FIELDS}) AS missing_required,
       count(*) FILTER ({HAS_MALFORMED_DATE}) AS bad_dates,
       blank_uuids + repeated_uuids + missing_required + bad_dates = 0 AS passed
FROM (SELECT *, row_number() OVER (PARTITION BY run_date, uuid) AS delivery FROM landed_users)
GROUP BY run_date
"""

CHECKS_BY_DAY = f"""
SELECT run_date, check_name, coalesce(found, 0) AS violations, violations = 0 AS passed, batch_passed
FROM (
    SELECT run_date, coalesce(passed, false) AS batch_passed,
           unnest(['dq_staging_not_empty', 'dq_no_null_uuid', 'dq_no_duplicate_uuid',
                   'dq_required_fields_present', 'dq_valid_dates']) AS check_name,
           unnest([(records IS NULL)::BIGINT, blank_uuids, repeated_uuids, missing_required, bad_dates]) AS found
    FROM ({_DAYS}) LEFT JOIN ({VIOLATIONS_BY_RUN}) USING (run_date)
)
"""

DUPLICATE_UUIDS = """
SELECT run_date, uuid, count(*) AS records, count(DISTINCT content) AS versions,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM (
    SELECT run_date, uuid, record_id, row(*COLUMNS(* EXCLUDE (record_id, run_date, extracted_at))) AS content
    FROM landed_users
) GROUP BY run_date, uuid HAVING count(*) > 1
"""

RECORD_VALIDATION_RESULTS = f"""
SELECT record_id, run_date, found = '' AS accepted, nullif(found, '') AS reasons
FROM (
    SELECT record_id, run_date, concat_ws(',',
        CASE WHEN {is_blank("uuid")} THEN 'blank_uuid'
             WHEN record_id > min(record_id) OVER (PARTITION BY run_date, uuid) THEN 'duplicate_uuid' END,
        CASE WHEN {MISSING_REQUIRED_FIELDS} THEN 'missing_required' END,
        CASE WHEN {HAS_MALFORMED_DATE} THEN 'bad_date' END) AS found
    FROM landed_users
)
"""

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT record_id, run_date, '{column}' AS column_name, '{rule}' AS rule FROM landed_users WHERE {is_violated}"
    for column, rule, is_violated in USER_RULES + LOCATION_RULES
)

KEY_STATISTICS = "\nUNION ALL\n".join(
    f"""
    SELECT '{table}' AS table_name, '{"address" if key == ADDRESS_COLUMNS else key}' AS key_name,
           (SELECT count(*) FROM {table}) AS total_rows,
           ((SELECT count(*) FROM {table}) - coalesce(sum(holders), 0))::BIGINT AS null_rows,
           count(*) FILTER (holders > 1) AS repeated_keys,
           coalesce(sum(holders - 1), 0)::BIGINT AS surplus_rows, repeated_keys = 0 AS is_unique
    FROM (SELECT count(*) AS holders FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL GROUP BY {key})
    """
    for table, key in [
        ("dim_users", "user_uuid"),
        ("dim_users", "username"),
        ("dim_locations", "location_key"),
        ("dim_locations", ADDRESS_COLUMNS),
        ("dim_dates", "date_key"),
        ("dim_dates", "full_date"),
        ("fact_user_registrations", "registration_id"),
        ("fact_user_registrations", "user_uuid"),
        ("staging_users", ADDRESS_COLUMNS),
        ("landed_users", "uuid"),
    ]
)

ORPHANED_KEYS = "\nUNION ALL\n".join(
    f"""
    SELECT registration_id, user_uuid, '{column}' AS column_name, '{parent}' AS parent_table
    FROM fact_user_registrations WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent})
    """
    for column, parent, key in [
        ("user_uuid", "dim_users", "user_uuid"),
        ("location_key", "dim_locations", "location_key"),
        ("dob_date_key", "dim_dates", "date_key"),
        ("reg_date_key", "dim_dates", "date_key"),
    ]
)

COLUMN_PROFILES = """
WITH counted AS (
    SELECT run_date, column_name, value, count(*) AS holders
    FROM (SELECT run_date, COLUMNS(* EXCLUDE (record_id, run_date, extracted_at))::VARCHAR FROM landed_users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_date))))
    GROUP BY ALL
)
SELECT run_date, column_name, sum(holders)::BIGINT AS records,
       coalesce(sum(holders) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(holders) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY holders DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(holders) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted GROUP BY run_date, column_name
"""

IMPLAUSIBLE_DATES = f"""
SELECT * FROM (
    SELECT record_id, run_date, uuid, unnest([
        CASE WHEN registered < born THEN 'registered_before_birth' END,
        CASE WHEN registered > run_date THEN 'registered_after_run' END,
        CASE WHEN {years_between("born", "run_date")} > 120 THEN 'older_than_120' END,
        CASE WHEN {years_between("born", "run_date")} <> dob_age THEN 'dob_age_mismatch' END,
        CASE WHEN {years_between("registered", "run_date")} <> registered_age THEN 'registered_age_mismatch' END
    ]) AS finding
    FROM (SELECT *, {BIRTH_DATE} AS born, {REGISTRATION_DATE} AS registered FROM landed_users)
    WHERE born IS NOT NULL AND registered IS NOT NULL
) WHERE finding IS NOT NULL
"""

CONFLICTING_ADDRESSES = f"""
SELECT {ADDRESS_COLUMNS}, count(*) AS records, count(DISTINCT place) AS variants,
       winner.city AS first_city, winner.state AS first_state, winner.country AS first_country,
       count(*) FILTER (place IS DISTINCT FROM winner) AS overruled_records
FROM (
    SELECT {ADDRESS_COLUMNS}, struct_pack(city, state, country) AS place,
           first(place) OVER (PARTITION BY {ADDRESS_COLUMNS} ORDER BY run_date, record_id) AS winner
    FROM landed_users WHERE {HAS_ADDRESS}
) GROUP BY {ADDRESS_COLUMNS}, winner HAVING variants > 1
"""

EMAILS_BY_DOMAIN = rf"""
SELECT CASE WHEN len(parts) = 2 AND parts[1] <> '' AND NOT regexp_matches(email, '[ \t\r\n]')
                 AND parts[2] LIKE '%.%' AND NOT list_contains(string_split(parts[2], '.'), '')
            THEN parts[2] END AS domain,
       sum(holders)::BIGINT AS users, count(email) AS distinct_emails,
       count(email) FILTER (holders > 1) AS shared_emails,
       sum(holders) / (SELECT count(*) FROM dim_users) AS user_share
FROM (
    SELECT email, string_split(email, '@') AS parts, count(*) AS holders
    FROM (SELECT {normalize_text("email")} AS email FROM dim_users) GROUP BY email
) GROUP BY domain
"""

RUN_VOLUMES = f"""
WITH runs AS (
    SELECT run_date, count(*) AS records, count(DISTINCT uuid) FILTER (NOT {is_blank("uuid")}) AS users,
           count(DISTINCT uuid) FILTER (NOT {is_blank("uuid")} AND run_date = first_run AND user_uuid IS NULL) AS new_users
    FROM (SELECT run_date, uuid, min(run_date) OVER (PARTITION BY uuid) AS first_run FROM landed_users)
    LEFT JOIN dim_users ON uuid = user_uuid
    GROUP BY run_date
)
SELECT run_date, coalesce(records, 0) AS records, coalesce(users, 0) AS users, coalesce(new_users, 0) AS new_users,
       median(runs.records) OVER (ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::DOUBLE AS baseline,
       CASE WHEN runs.records IS NULL THEN 'missed' WHEN runs.records < baseline / 2 THEN 'low'
            WHEN runs.records > baseline * 2 THEN 'high' ELSE 'ok' END AS status
FROM ({_DAYS}) LEFT JOIN runs USING (run_date)
"""

STABILITY_BY_RUN = """
WITH sides AS (
    SELECT run_date, true AS in_run, gender, title, nationality FROM landed_users
    UNION ALL
    SELECT run_date, false, gender, title, nationality FROM dim_users, (SELECT DISTINCT run_date FROM landed_users)
), counted AS (
    SELECT run_date, attribute, count(*) FILTER (in_run) + 0.5::DOUBLE AS a,
           count(*) FILTER (NOT in_run) + 0.5::DOUBLE AS b
    FROM sides UNPIVOT INCLUDE NULLS (value FOR attribute IN (gender, title, nationality))
    GROUP BY run_date, attribute, value
), shares AS (
    SELECT run_date, attribute, a / sum(a) OVER same AS p, b / sum(b) OVER same AS q
    FROM counted WINDOW same AS (PARTITION BY run_date, attribute)
)
SELECT run_date, attribute, count(*) AS categories, sum((p - q) * ln(p / q)) AS psi, psi > 0.2 AS drifted
FROM shares GROUP BY run_date, attribute
"""

RUN_RECONCILIATION = f"""
WITH records AS (
    SELECT run_date, uuid, row({ATTRIBUTE_COLUMNS}) AS content, CASE WHEN {HAS_ADDRESS} THEN row({ADDRESS_COLUMNS}) END AS address
    FROM landed_users
)
SELECT run_date, count(*) AS records,
       count(*) FILTER (uuid IN (SELECT user_uuid FROM dim_users)) AS known_user,
       count(*) FILTER (EXISTS (
           FROM dim_users WHERE user_uuid = uuid AND row({ATTRIBUTE_COLUMNS}) IS NOT DISTINCT FROM content
       )) AS current_user_values,
       count(*) FILTER (EXISTS (FROM dim_locations WHERE {HAS_ADDRESS} AND row({ADDRESS_COLUMNS}) = address)) AS known_address,
       count(*) FILTER (uuid IN (SELECT user_uuid FROM fact_user_registrations)) AS with_fact,
       count(*) FILTER (EXISTS (
           FROM fact_user_registrations JOIN dim_locations USING (location_key)
           WHERE user_uuid = uuid AND {HAS_ADDRESS} AND row({ADDRESS_COLUMNS}) = address
       )) AS fact_at_same_address
FROM records GROUP BY run_date
"""

RUN_TIMES = """
SELECT run_date, count(*) AS records, min(extracted_at) AS started_at, max(extracted_at) AS finished_at,
       (min(extracted_at)::DATE - run_date)::INT AS days_late,
       count(*) FILTER (extracted_at > opened + INTERVAL 120 MINUTE) AS overdue_records,
       CASE WHEN days_late > 0 THEN 'late' WHEN overdue_records > 0 THEN 'overran' ELSE 'on_time' END AS status
FROM (SELECT *, min(extracted_at) OVER (PARTITION BY run_date) AS opened FROM landed_users)
GROUP BY run_date
"""
