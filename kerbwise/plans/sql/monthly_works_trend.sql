WITH {{_history_lists_england}}
SELECT year, month, highway_authority,
  count(*) FILTER (WHERE list = 'completed') AS completed, count(*) FILTER (WHERE list = 'in_progress') AS in_progress
FROM (SELECT *, 'completed' AS list FROM completed_list UNION ALL SELECT *, 'in_progress' AS list FROM in_progress_list)
GROUP BY year, month, highway_authority
