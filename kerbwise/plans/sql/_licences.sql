licences AS (
  SELECT code_int, ofgem_electricity_licence, ofgem_gas_licence, ofcom_licence, ofwat_licence FROM (
    SELECT *, row_number() OVER (
      PARTITION BY code_int
      ORDER BY account_name IS NULL, account_name, ofgem_electricity_licence NULLS FIRST, ofgem_gas_licence NULLS FIRST, ofcom_licence NULLS FIRST, ofwat_licence NULLS FIRST) AS _rn
    FROM (SELECT *, TRY_CAST(ROUND(TRY_CAST(swa_code AS DECIMAL(38,18))) AS INTEGER) AS code_int FROM register)
    WHERE code_int IS NOT NULL
  ) WHERE _rn = 1
)
