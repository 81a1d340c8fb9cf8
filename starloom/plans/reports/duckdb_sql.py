"""DuckDB SQL versions of the reports, run against the exported tables."""

_FACTS_WITH_DATES = "fact_user_registrations JOIN dim_dates ON date_key = reg_date_key"
_FACTS_WITH_LOCATIONS = (
    "fact_user_registrations LEFT JOIN dim_locations USING (location_key)"
)

REGISTRATIONS_BY_YEAR = """
SELECT year, count(*) AS registrations, avg(age_at_registration) AS avg_age,
       min(age_at_registration) AS min_age, max(age_at_registration) AS max_age
FROM fact_user_registrations LEFT JOIN dim_dates ON date_key = reg_date_key GROUP BY year
"""

DAILY_TREND = f"""
WITH counted AS (SELECT full_date, count(*) AS facts FROM {_FACTS_WITH_DATES} GROUP BY full_date),
days AS (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date FROM counted)
SELECT full_date, coalesce(facts, 0) AS registrations,
       (sum(registrations) OVER (ORDER BY full_date ROWS 6 PRECEDING))::BIGINT AS last_7_days,
       (sum(registrations) OVER (ORDER BY full_date))::BIGINT AS running_total
FROM days LEFT JOIN counted USING (full_date)
"""

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT country, date_trunc('month', full_date)::DATE AS month_start, count(*) AS registrations
    FROM {_FACTS_WITH_DATES} LEFT JOIN dim_locations USING (location_key) GROUP BY ALL
)
SELECT now.*, coalesce(m.registrations, 0) AS previous_month, coalesce(y.registrations, 0) AS previous_year,
       now.registrations / m.registrations AS month_ratio, now.registrations / y.registrations AS year_ratio
FROM months now
LEFT JOIN months m ON m.country IS NOT DISTINCT FROM now.country AND m.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.country IS NOT DISTINCT FROM now.country AND y.month_start = now.month_start - INTERVAL 1 YEAR
"""

WEEKDAYS_BY_QUARTER = f"""
SELECT year, quarter, count(*) AS registrations,
       count(*) FILTER (name = 'monday') AS monday, count(*) FILTER (name = 'tuesday') AS tuesday,
       count(*) FILTER (name = 'wednesday') AS wednesday, count(*) FILTER (name = 'thursday') AS thursday,
       count(*) FILTER (name = 'friday') AS friday, count(*) FILTER (name = 'saturday') AS saturday,
       count(*) FILTER (name = 'sunday') AS sunday, avg(is_weekend::INT) AS weekend_share
FROM (SELECT *, lower(trim(day_of_week, ' ')) AS name FROM {_FACTS_WITH_DATES}) GROUP BY year, quarter
"""

BIRTH_COHORTS = """
SELECT *, (sum(registrations) OVER (PARTITION BY birth_year))::BIGINT AS cohort_size,
       sum(registrations) OVER (PARTITION BY birth_year ORDER BY registration_year) / cohort_size AS cumulative_share
FROM (
    SELECT birth.year AS birth_year, signup.year AS registration_year, count(*) AS registrations
    FROM fact_user_registrations
    JOIN dim_dates birth ON birth.date_key = dob_date_key JOIN dim_dates signup ON signup.date_key = reg_date_key
    GROUP BY ALL
)
"""

SIGNUP_BURSTS = f"""
SELECT location_key, max(in_week) AS peak_registrations,
       first(full_date ORDER BY in_week DESC, full_date) AS peak_end, count(*) AS registrations
FROM (
    SELECT location_key, full_date,
           count(*) OVER (PARTITION BY location_key ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING) AS in_week
    FROM {_FACTS_WITH_DATES} WHERE location_key IS NOT NULL
) GROUP BY location_key HAVING max(in_week) >= 3
"""

PLACE_SUBTOTALS = f"""
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END
           AS level,
       country, state, city, count(*) AS registrations, count(DISTINCT location_key) AS locations,
       avg(age_at_registration) AS avg_age
FROM {_FACTS_WITH_LOCATIONS} GROUP BY ROLLUP (country, state, city) HAVING count(*) > 0
"""

TOP_CITIES = f"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, city, state NULLS LAST))::INT AS place,
       state, city, count(*) AS registrations, count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM {_FACTS_WITH_LOCATIONS} WHERE country IS NOT NULL AND city IS NOT NULL
GROUP BY country, state, city QUALIFY place <= 5
"""

AGE_PERCENTILES = f"""
SELECT country, count(*) AS registrations, quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50,
       quantile_cont(age, 0.75) AS p75, quantile_cont(age, 0.95) AS p95, stddev_samp(age) AS stddev_age
FROM (SELECT country, age_at_registration::DOUBLE AS age FROM {_FACTS_WITH_LOCATIONS}) WHERE age IS NOT NULL GROUP BY country
"""

DEMOGRAPHIC_SUBTOTALS = """
SELECT grouping(gender, nationality, age_band)::INT AS rolled_up, gender, nationality, age_band,
       count(*) AS registrations, count(*) / (SELECT count(*) FROM fact_user_registrations) AS share
FROM (
    SELECT gender, nationality,
           CASE WHEN age_at_registration >= 18 THEN '18+' WHEN age_at_registration >= 16 THEN '16-17'
                WHEN age_at_registration >= 13 THEN '13-15' WHEN age_at_registration >= 0 THEN '0-12'
                WHEN age_at_registration < 0 THEN 'invalid' END AS age_band
    FROM fact_user_registrations LEFT JOIN dim_users USING (user_uuid)
) GROUP BY CUBE (gender, nationality, age_band) HAVING count(*) > 0
"""

USER_PROFILES = """
SELECT user_uuid, username, first_name, last_name, gender, email, nationality, registration_id, age_at_registration,
       city, state, country, postcode, latitude, longitude,
       birth.full_date AS dob_date, signup.full_date AS registered_date, signup.is_weekend AS registered_on_weekend
FROM dim_users LEFT JOIN fact_user_registrations USING (user_uuid) LEFT JOIN dim_locations USING (location_key)
LEFT JOIN dim_dates birth ON birth.date_key = dob_date_key LEFT JOIN dim_dates signup ON signup.date_key = reg_date_key
QUALIFY row_number() OVER (PARTITION BY user_uuid ORDER BY registration_id) = 1
"""
