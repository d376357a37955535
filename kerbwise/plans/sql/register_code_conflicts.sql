SELECT TRY_CAST(ROUND(TRY_CAST(nullif(swa_code, 'nan') AS DECIMAL(38,18))) AS INTEGER) AS swa_code_int, count(*) AS rows,
  count(DISTINCT nullif(account_name, 'nan')) AS distinct_names
FROM organisations WHERE TRY_CAST(ROUND(TRY_CAST(nullif(swa_code, 'nan') AS DECIMAL(38,18))) AS INTEGER) IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
