"""Brute-force DuckDB reference queries for the spatial jobs, run against the exported tables."""

from starloom.functions.duckdb_sql import (
    ADDRESS_COLUMNS,
    HAS_ADDRESS,
    is_blank,
    great_circle_m,
    number,
)

_GEOCODED_LOCATIONS = (
    "SELECT * FROM dim_locations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"
)

SETTLED_REGIONS = f"""
WITH RECURSIVE placed AS (
    SELECT location_key, floor(10 * latitude)::INT AS north, floor(10 * longitude)::INT AS east FROM ({_GEOCODED_LOCATIONS})
), cells AS (SELECT north, east, min(location_key) AS cell FROM placed GROUP BY ALL),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbour FROM cells a JOIN cells b
    ON b.north BETWEEN a.north - 1 AND a.north + 1 AND b.east BETWEEN a.east - 1 AND a.east + 1
), reached (cell, origin) AS (
    SELECT cell, cell FROM cells
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell) WHERE origin < neighbour
)
SELECT region_key, count(DISTINCT cell) AS cells, count(DISTINCT location_key) AS locations,
       count(registration_id) AS registrations
FROM (SELECT cell, min(origin) AS region_key FROM reached GROUP BY cell)
JOIN cells USING (cell) JOIN placed USING (north, east) LEFT JOIN fact_user_registrations USING (location_key)
GROUP BY region_key
"""

NEAREST_LOCATIONS = f"""
WITH places AS (SELECT location_key, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon FROM ({_GEOCODED_LOCATIONS})),
nearest AS (
    SELECT a.location_key, b.location_key AS nearest_key,
           round({great_circle_m("a.lat", "a.lon", "b.lat", "b.lon")})::INT AS distance_m
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE a.location_key <> b.location_key AND distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.location_key ORDER BY distance_m, nearest_key) = 1
)
SELECT location_key, nearest_key, distance_m FROM places LEFT JOIN nearest USING (location_key)
"""

USER_MOVES = f"""
WITH homes AS (
    SELECT uuid, run_date, row({ADDRESS_COLUMNS}) AS address, postcode, country,
           {number("latitude")} AS lat, {number("longitude")} AS lon, abs(lat) <= 90 AND abs(lon) <= 180 AS usable,
           dense_rank() OVER (PARTITION BY uuid ORDER BY run_date) AS visit
    FROM landed_users WHERE NOT {is_blank("uuid")} AND {HAS_ADDRESS}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY uuid, run_date)
)
SELECT b.uuid, b.run_date AS moved_on, a.run_date AS previous_run_date, a.postcode AS from_postcode,
       b.postcode AS to_postcode, a.country AS from_country, b.country AS to_country,
       CASE WHEN a.usable AND b.usable
            THEN {great_circle_m("a.lat", "a.lon", "b.lat", "b.lon")} / 1000 END AS distance_km
FROM homes a JOIN homes b ON a.uuid = b.uuid AND b.visit = a.visit + 1 WHERE a.address <> b.address
"""
