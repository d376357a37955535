SELECT year, month, TRY_CAST(ROUND(TRY_CAST(promoter_swa_code AS DECIMAL(38,18))) AS INTEGER) AS promoter_code,
  count(DISTINCT event_reference) AS events, count(DISTINCT permit_reference_number) AS permits
FROM permit_events GROUP BY year, month, promoter_code
