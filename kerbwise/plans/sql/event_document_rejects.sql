SELECT archive_path, member_name, body FROM permit_event_json WHERE NOT coalesce((CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END), false)
