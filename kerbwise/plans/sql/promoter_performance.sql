WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_lists_england}},
{{_enrich}}
SELECT promoter_code, count(*) AS completed, count(*) FILTER (WHERE overrun_days > 0) AS overran,
  count(*) FILTER (WHERE overrun_days > 0) / count(*) AS overrun_share, avg(CASE WHEN h >= 0 THEN h END) AS mean_hours
FROM (SELECT TRY_CAST(ROUND(TRY_CAST(promoter_swa_code AS DECIMAL(38,18))) AS INTEGER) AS promoter_code, (epoch_us(CASE WHEN regexp_full_match(actual_end_date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(actual_end_date_time, 'Z', '') AS TIMESTAMP) END) - epoch_us(CASE WHEN regexp_full_match(actual_start_date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(actual_start_date_time, 'Z', '') AS TIMESTAMP) END)) / 3600000000.0 AS h,
        CAST(CASE WHEN regexp_full_match(actual_end_date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(actual_end_date_time, 'Z', '') AS TIMESTAMP) END AS DATE) - CASE WHEN regexp_full_match(proposed_end_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(proposed_end_date AS DATE) END AS overrun_days FROM completed_works)
GROUP BY promoter_code
