SELECT DISTINCT * FROM permit_events
