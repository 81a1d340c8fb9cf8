"""Brute-force DuckDB SQL equivalents of the rule-based duplicate detection jobs, run against the exported tables."""

from starloom.functions.duckdb_sql import is_blank, normalize_text

SHARED_USERNAMES = f"""
SELECT {normalize_text("username")} AS username_key, count(*) AS accounts, count(DISTINCT username) AS spellings,
       first(user_uuid ORDER BY updated_at DESC, user_uuid) AS latest_user_uuid
FROM dim_users WHERE username_key <> '' GROUP BY username_key HAVING count(*) > 1
"""

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
SIMILAR_ACCOUNTS = f"""
WITH accounts AS (
    SELECT uuid, dob_date, postcode, string_split({normalize_text("first_name")} || ' ' || {normalize_text("last_name")}, '') AS name
    FROM (
        FROM landed_users WHERE NOT {is_blank("uuid")}
        QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY run_date DESC, record_id DESC) = 1
    )
    WHERE NOT ({is_blank("first_name")} OR {is_blank("last_name")} OR {is_blank("dob_date")} OR {is_blank("postcode")})
      AND postcode <> 'None'
)
SELECT a.uuid AS left_uuid, b.uuid AS right_uuid, dob_date, postcode,
       levenshtein(
           array_to_string([chr(list_position(list_sort(list_distinct(a.name || b.name)), c)) FOR c IN a.name], ''),
           array_to_string([chr(list_position(list_sort(list_distinct(a.name || b.name)), c)) FOR c IN b.name], '')
       )::INT AS distance
FROM accounts a JOIN accounts b USING (dob_date, postcode)
WHERE a.uuid < b.uuid AND abs(len(a.name) - len(b.name)) <= 2 AND distance <= 2
"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT user_uuid, 'email' AS kind, {normalize_text("email")} AS contact FROM dim_users WHERE NOT {is_blank("email")}
    UNION
    SELECT user_uuid, 'number', regexp_replace(number, '[^0-9]', '', 'g')
    FROM (SELECT user_uuid, unnest([phone, cell]) AS number FROM dim_users) WHERE regexp_matches(number, '[1-9]')
), links AS MATERIALIZED (
    SELECT DISTINCT a.user_uuid, b.user_uuid AS other FROM contacts a JOIN contacts b USING (kind, contact)
), reached (user_uuid, origin) AS (
    SELECT user_uuid, user_uuid FROM dim_users
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_uuid) WHERE origin < other
)
SELECT user_uuid, min(origin) AS cluster_uuid, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY user_uuid
"""
