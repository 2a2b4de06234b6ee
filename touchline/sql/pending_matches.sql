WITH busiest AS (
  SELECT competition_id, season_id FROM fixtures WHERE match_status = 'available'
  GROUP BY competition_id, season_id ORDER BY count(DISTINCT match_id) DESC, competition_id, season_id LIMIT 1
),
listed AS (SELECT DISTINCT match_id FROM fixtures JOIN busiest USING (competition_id, season_id) WHERE match_status = 'available')
SELECT l.match_id, EXISTS (SELECT 1 FROM raw_event_files r WHERE r.match_id = l.match_id) AS has_file
FROM listed l WHERE l.match_id NOT IN (SELECT match_id FROM match_events)
