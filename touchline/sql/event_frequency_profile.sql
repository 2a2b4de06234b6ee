SELECT 'type' AS dimension, type AS value, count(*) AS n_rows FROM match_events GROUP BY type
UNION ALL SELECT 'position', position, count(*) FROM match_events GROUP BY position
UNION ALL SELECT 'total', NULL, count(*) FROM match_events
UNION ALL SELECT 'matches', NULL, count(DISTINCT match_id) FROM match_events
