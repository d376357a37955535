month_events AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN TRY_CAST(replace(event_time, 'Z', '') AS TIMESTAMP) END AS _ts FROM permit_events WHERE permit_reference_number IS NOT NULL AND highway_authority IN ('TRANSPORT FOR LONDON (TFL)', 'CITY OF WESTMINSTER', 'CITY OF LONDON CORPORATION', 'ROYAL BOROUGH OF GREENWICH', 'ROYAL BOROUGH OF KENSINGTON AND CHELSEA', 'ROYAL BOROUGH OF KINGSTON UPON THAMES', 'LONDON BOROUGH OF BARKING AND DAGENHAM', 'LONDON BOROUGH OF BARNET', 'LONDON BOROUGH OF BEXLEY', 'LONDON BOROUGH OF BRENT', 'LONDON BOROUGH OF BROMLEY', 'LONDON BOROUGH OF CAMDEN', 'LONDON BOROUGH OF CROYDON', 'LONDON BOROUGH OF EALING', 'LONDON BOROUGH OF ENFIELD', 'LONDON BOROUGH OF HACKNEY', 'LONDON BOROUGH OF HAMMERSMITH & FULHAM', 'LONDON BOROUGH OF HARINGEY', 'LONDON BOROUGH OF HARROW', 'LONDON BOROUGH OF HAVERING', 'LONDON BOROUGH OF HILLINGDON', 'LONDON BOROUGH OF HOUNSLOW', 'LONDON BOROUGH OF ISLINGTON', 'LONDON BOROUGH OF LAMBETH', 'LONDON BOROUGH OF LEWISHAM', 'LONDON BOROUGH OF MERTON', 'LONDON BOROUGH OF NEWHAM', 'LONDON BOROUGH OF REDBRIDGE', 'LONDON BOROUGH OF RICHMOND UPON THAMES', 'LONDON BOROUGH OF SOUTHWARK', 'LONDON BOROUGH OF SUTTON', 'LONDON BOROUGH OF TOWER HAMLETS', 'LONDON BOROUGH OF WALTHAM FOREST', 'LONDON BOROUGH OF WANDSWORTH')
),
completed_list AS (
  SELECT year, month, event_type, event_time, permit_reference_number, promoter_organisation, promoter_swa_code, highway_authority, highway_authority_swa_code, work_category, works_location_type, proposed_start_date, proposed_end_date, actual_start_date_time, actual_end_date_time, collaborative_working, activity_type, is_traffic_sensitive, is_ttro_required, traffic_management_type_ref, street_name, road_category, usrn, work_status_ref FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month, permit_reference_number ORDER BY _ts DESC NULLS LAST, event_reference DESC) AS _rn
    FROM month_events WHERE work_status_ref = 'completed' AND event_type = 'WORK_STOP'
  ) WHERE _rn = 1
),
in_progress_list AS (
  SELECT year, month, event_type, event_time, permit_reference_number, promoter_organisation, promoter_swa_code, highway_authority, highway_authority_swa_code, work_category, works_location_type, proposed_start_date, proposed_end_date, actual_start_date_time, actual_end_date_time, collaborative_working, activity_type, is_traffic_sensitive, is_ttro_required, traffic_management_type_ref, street_name, road_category, usrn, work_status_ref FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month, permit_reference_number ORDER BY _ts DESC NULLS LAST, event_reference DESC) AS _rn
    FROM month_events e WHERE work_status_ref = 'in_progress' AND NOT EXISTS (
      SELECT 1 FROM month_events c
      WHERE c.year = e.year AND c.month = e.month AND c.permit_reference_number = e.permit_reference_number
        AND c.work_status_ref = 'completed' AND c.event_type = 'WORK_STOP' AND c.highway_authority = e.highway_authority)
  ) WHERE _rn = 1
)
