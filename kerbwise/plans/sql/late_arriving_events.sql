SELECT DISTINCT event_reference, event_time, year, month, CAST(months_late AS INTEGER) AS months_late FROM (
  SELECT *, (year * 12 + month) - (year(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END) * 12 + month(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END)) AS months_late
  FROM permit_events) WHERE months_late > 0
