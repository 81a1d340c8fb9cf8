"""DuckDB reference queries that compute the ingest jobs' results from the exported tables."""

from starloom.functions.duckdb_sql import try_parse_date
from starloom.schemas import USER_JSON_PATHS


def _parse_int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INT) END)"


def _parse_date_prefix_sql(expr: str) -> str:
    return f"strftime({try_parse_date(f'left({expr}, 10)')}, '%Y-%m-%d')"


_RECORDS = """
SELECT run_date, response_id, (generate_subscripts(results, 1) - 1)::INT AS position, unnest(results) AS record
FROM (
    SELECT run_date, response_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM (SELECT DISTINCT * FROM api_responses WHERE http_status < 400)
)
"""

_RAW_USERS = f"""
SELECT run_date, response_id, position,
       {", ".join(f"json_extract_string(record, '$.{path}') AS {name}" for name, path in USER_JSON_PATHS.items())}
FROM ({_RECORDS})
"""

FLAT_USERS = f"""
SELECT * REPLACE (
    coalesce(postcode, 'None') AS postcode,
    {_parse_int_sql("street_number")} AS street_number,
    {_parse_int_sql("dob_age")} AS dob_age,
    {_parse_int_sql("registered_age")} AS registered_age,
    {_parse_date_prefix_sql("dob_date")} AS dob_date,
    {_parse_date_prefix_sql("registered_date")} AS registered_date
) FROM ({_RAW_USERS})
"""

RESPONSE_OUTCOMES = """
SELECT response_id, run_date,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_valid(body) IS NOT TRUE THEN 'malformed'
            WHEN json_type(body, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
            WHEN json_array_length(body, '$.results') = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       (CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.results') ELSE 0 END)::BIGINT AS records
FROM (SELECT DISTINCT * FROM api_responses)
"""

CAST_FAILURES = f"""
SELECT run_date, response_id, position, column_name, raw_value
FROM ({_RAW_USERS})
UNPIVOT (raw_value FOR column_name IN (street_number, dob_age, registered_age, dob_date, registered_date))
WHERE CASE WHEN column_name LIKE '%date' THEN {_parse_date_prefix_sql("raw_value")} IS NULL
           ELSE {_parse_int_sql("raw_value")} IS NULL END
"""

PAYLOAD_PATHS = f"""
WITH RECURSIVE nodes (run_date, holder, path, node) AS (
    SELECT run_date, concat(response_id, '/', position), NULL::VARCHAR, record FROM ({_RECORDS})
    UNION ALL
    SELECT run_date, holder, concat_ws('.', nodes.path, member.key), member.value
    FROM nodes, json_each(node) AS member WHERE json_type(node) = 'OBJECT'
), typed AS (
    SELECT run_date, holder, path,
           CASE WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
                WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type
    FROM nodes WHERE path IS NOT NULL
)
SELECT run_date, path, json_type, count(DISTINCT holder) AS records,
       min(run_date) OVER (PARTITION BY path, json_type) AS first_run_date,
       path IN {tuple(USER_JSON_PATHS.values())} AS mapped
FROM typed GROUP BY run_date, path, json_type
"""

RETRY_OUTCOMES = f"""
WITH attempts AS (
    SELECT request_id, run_date, regexp_extract(url, '://([^/]*)', 1) AS host, elapsed_ms, outcome = 'ok' AS served,
           row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS place
    FROM (SELECT DISTINCT * FROM api_responses) JOIN ({RESPONSE_OUTCOMES}) USING (response_id, run_date)
), counted AS (
    SELECT opening.run_date, opening.host, count(DISTINCT request_id) AS requests, count(*) AS attempts,
           count(DISTINCT request_id) FILTER (opening.served) AS served_at_once,
           count(DISTINCT request_id) FILTER (made.served) AS served_at_all,
           coalesce(sum(made.elapsed_ms) FILTER (NOT made.served), 0)::BIGINT AS wasted_ms
    FROM attempts opening JOIN attempts made USING (request_id) WHERE opening.place = 1 GROUP BY 1, 2
)
SELECT run_date, host, requests, attempts, served_at_once, served_at_all - served_at_once AS served_on_retry,
       requests - served_at_all AS never_served, wasted_ms
FROM counted
"""

# Excludes the response bodies, whose formatting is unspecified.
PURGED_RESPONSES = """
WITH responses AS (
    SELECT response_id, run_date, body, count(*) AS copies,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END, false) AS readable
    FROM api_responses GROUP BY response_id, run_date, body
), hits AS (
    SELECT response_id, count(*) AS found
    FROM (
        SELECT response_id, unnest(
            CASE WHEN readable THEN json_extract_string(body, '$.results[*].login.uuid') ELSE split(body, '"')[2:-2] END
        ) AS user_uuid FROM responses
    ) SEMI JOIN user_deletions USING (user_uuid) GROUP BY response_id
)
SELECT response_id, run_date, copies,
       CASE WHEN found IS NULL THEN 'kept' WHEN readable THEN 'purged' ELSE 'cleared' END AS action,
       CASE WHEN readable THEN coalesce(found, 0) END AS records_removed,
       CASE WHEN readable THEN json_array_length(body, '$.results')::BIGINT - records_removed END AS records_left
FROM responses LEFT JOIN hits USING (response_id)
"""
