SELECT event_reference, min(year) AS year, min(month) AS month, count(*) AS copies FROM permit_events GROUP BY event_reference HAVING count(*) >= 2
