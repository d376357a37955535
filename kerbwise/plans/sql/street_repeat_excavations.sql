WITH done AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY permit_reference_number ORDER BY CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END DESC NULLS LAST, event_reference DESC) AS _rn
    FROM permit_events WHERE permit_reference_number IS NOT NULL AND work_status_ref = 'completed' AND event_type = 'WORK_STOP'
  ) WHERE _rn = 1
),
c AS (
  SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(usrn), '[0-9]+') THEN TRY_CAST(trim(usrn) AS BIGINT) END AS usrn, permit_reference_number AS permit, TRY_CAST(ROUND(TRY_CAST(promoter_swa_code AS DECIMAL(38,18))) AS INTEGER) AS promoter,
    epoch_us(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END) AS t FROM done)
  WHERE usrn IS NOT NULL AND promoter IS NOT NULL AND t IS NOT NULL
),
best AS (
  SELECT c1.usrn, c1.permit, c1.t, c2.permit AS previous_permit, c2.t AS prev_t,
    row_number() OVER (PARTITION BY c1.permit ORDER BY c2.t DESC, c2.permit ASC) AS _rn
  FROM c c1 JOIN c c2 ON c1.usrn = c2.usrn AND c1.promoter <> c2.promoter AND c2.t < c1.t
)
SELECT usrn, permit AS permit_reference_number, make_timestamp(t) AS completed_at, previous_permit,
  (t - prev_t) / 86400000000.0 AS days_since
FROM best WHERE _rn = 1 AND t - prev_t <= 90 * 86400000000
