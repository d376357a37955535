WITH {{_register}}
SELECT DISTINCT swa_code, account_name, account_type FROM register
WHERE account_type IS NOT NULL AND account_type <> 'Statutory Undertaker' AND account_name IS NOT NULL
  AND regexp_replace(lower(trim(account_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))), '^(\S*)\s+', '\1 ') NOT IN (SELECT regexp_replace(lower(trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))), '^(\S*)\s+', '\1 ') FROM authorities WHERE name IS NOT NULL)
