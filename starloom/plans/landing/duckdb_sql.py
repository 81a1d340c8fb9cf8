"""DuckDB SQL equivalents of the landing jobs, run against the exported tables."""

LATEST_RUN = """
SELECT * EXCLUDE (record_id, run_date, extracted_at) FROM landed_users
WHERE run_date = (SELECT max(run_date) FROM landed_users)
"""

EXPIRY_BY_FOLDER = r"""
SELECT folder,
       count(*) FILTER (landed AND old) AS expired_files,
       coalesce(sum(size_bytes) FILTER (landed AND old), 0)::BIGINT AS expired_bytes,
       count(*) FILTER (landed AND NOT old) AS kept_files,
       coalesce(sum(size_bytes) FILTER (landed AND NOT old), 0)::BIGINT AS kept_bytes,
       count(*) FILTER (NOT landed) AS ignored_files
FROM (
    SELECT size_bytes, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           regexp_matches(file_path, '(^|/)users_raw_[^/]*\.parquet$') AS landed,
           modified_at < TIMESTAMP '2026-06-28' AS old
    FROM landing_files
) GROUP BY folder
"""

ERASED_BY_RUN = """
SELECT run_date, count(*) AS rows_before, count(user_uuid) AS rows_removed,
       count(DISTINCT user_uuid) AS users_removed, rows_before - rows_removed AS rows_after
FROM landed_users LEFT JOIN (SELECT DISTINCT user_uuid FROM user_deletions) ON uuid = user_uuid
GROUP BY run_date
"""

PENDING_ERASURES = """
WITH logged AS (
    SELECT DISTINCT unnest(
        CASE WHEN CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END
             THEN json_extract_string(body, '$.results[*].login.uuid') ELSE split(body, '"')[2:-2] END
    ) AS uuid FROM api_responses
)
SELECT user_uuid, first_requested_at, requests,
       EXISTS (FROM dim_users u WHERE u.user_uuid = d.user_uuid) AS in_dim_users,
       EXISTS (FROM fact_user_registrations f WHERE f.user_uuid = d.user_uuid) AS has_fact,
       EXISTS (FROM staging_users WHERE uuid = d.user_uuid) AS in_staging,
       (SELECT count(*) FROM landed_users WHERE uuid = d.user_uuid) AS landed_records,
       false AS in_rejected_records, EXISTS (FROM logged WHERE uuid = d.user_uuid) AS in_response_log,
       (DATE '2026-07-01' - first_requested_at::DATE)::INT AS days_waiting
FROM (
    SELECT user_uuid, min(requested_at) AS first_requested_at, count(DISTINCT deletion_id) AS requests
    FROM user_deletions GROUP BY user_uuid
) d
WHERE user_uuid IN (
    SELECT user_uuid FROM dim_users UNION SELECT user_uuid FROM fact_user_registrations
    UNION SELECT uuid FROM staging_users UNION SELECT uuid FROM landed_users UNION FROM logged
)
"""
