SELECT promoter_swa_code, count(DISTINCT event_reference) AS events, count(DISTINCT permit_reference_number) AS permits
FROM permit_events
WHERE TRY_CAST(ROUND(TRY_CAST(promoter_swa_code AS DECIMAL(38,18))) AS INTEGER) IS NULL OR TRY_CAST(ROUND(TRY_CAST(promoter_swa_code AS DECIMAL(38,18))) AS INTEGER) NOT IN (
  SELECT TRY_CAST(ROUND(TRY_CAST(nullif(swa_code, 'nan') AS DECIMAL(38,18))) AS INTEGER) FROM organisations WHERE TRY_CAST(ROUND(TRY_CAST(nullif(swa_code, 'nan') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL)
GROUP BY promoter_swa_code
