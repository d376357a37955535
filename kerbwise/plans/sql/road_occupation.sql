WITH {{_timed_events}},
spans AS (
  SELECT permit_reference_number, TRY_CAST(ROUND(TRY_CAST(highway_authority_swa_code AS DECIMAL(38,18))) AS INTEGER) AS authority_code,
    CASE WHEN regexp_full_match(trim(usrn), '[0-9]+') THEN TRY_CAST(trim(usrn) AS BIGINT) END AS street,
    CAST(TRY_CAST(replace(actual_start_date_time, 'Z', '') AS TIMESTAMP) AS DATE) AS first_day,
    CAST(coalesce(TRY_CAST(replace(actual_end_date_time, 'Z', '') AS TIMESTAMP), t) AS DATE) AS last_day
  FROM latest
),
days AS (
  SELECT authority_code, street, CAST(unnest(range(first_day, last_day + 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans WHERE street IS NOT NULL AND first_day <= last_day
),
street_days AS (SELECT street, day, count(*) AS works FROM days GROUP BY street, day)
SELECT authority_code, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS work_days,
  count(DISTINCT (street, day)) AS street_days, count(DISTINCT (street, day)) FILTER (WHERE works > 1) AS shared_street_days
FROM days JOIN street_days USING (street, day)
GROUP BY ALL
