WITH {{_register}},
{{_street_dim}},
{{_licences}},
{{_lists_england}},
{{_enrich}}
SELECT work_category, count(*) AS permits, avg(h) AS mean_hours, min(h) AS min_hours, max(h) AS max_hours FROM (
  SELECT work_category, (epoch_us(CASE WHEN regexp_full_match(actual_end_date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(actual_end_date_time, 'Z', '') AS TIMESTAMP) END) - epoch_us(CASE WHEN regexp_full_match(actual_start_date_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(actual_start_date_time, 'Z', '') AS TIMESTAMP) END)) / 3600000000.0 AS h FROM completed_works) WHERE h >= 0 GROUP BY work_category
