SELECT * FROM match_events QUALIFY row_number() OVER (PARTITION BY type ORDER BY match_id, index) = 1
