WITH RECURSIVE codes AS (
  SELECT TRY_CAST(ROUND(TRY_CAST(nullif(swa_code, 'nan') AS DECIMAL(38,18))) AS INTEGER) AS code, TRY_CAST(ROUND(TRY_CAST(nullif(swa_code_of_new_company, 'nan') AS DECIMAL(38,18))) AS INTEGER) AS succ FROM organisations
),
edges AS (SELECT code, min(succ) AS succ FROM codes WHERE code IS NOT NULL GROUP BY code),
starts AS (SELECT DISTINCT code FROM codes WHERE code IS NOT NULL),
walk(start, pos, steps, seen, cyc, done) AS (
  SELECT code, code, 0, [code], false, false FROM starts
  UNION ALL
  SELECT w.start,
    CASE WHEN list_contains(w.seen, e.succ) THEN w.pos ELSE e.succ END,
    CASE WHEN list_contains(w.seen, e.succ) THEN w.steps ELSE w.steps + 1 END,
    list_append(w.seen, e.succ), list_contains(w.seen, e.succ), list_contains(w.seen, e.succ)
  FROM walk w JOIN edges e ON e.code = w.pos AND e.succ IS NOT NULL
  WHERE NOT w.done
),
last AS (SELECT start, arg_max(pos, steps + CAST(cyc AS INTEGER)) AS pos, max(steps) AS steps, bool_or(cyc) AS cyc FROM walk GROUP BY start)
SELECT CAST(start AS INTEGER) AS swa_code_int,
  CAST(CASE WHEN NOT cyc THEN pos END AS INTEGER) AS final_code,
  CAST(CASE WHEN NOT cyc THEN steps END AS INTEGER) AS steps,
  cyc AS in_cycle
FROM last
