WITH busiest AS (
  SELECT competition_id, season_id FROM fixtures WHERE match_status = 'available'
  GROUP BY competition_id, season_id ORDER BY count(DISTINCT match_id) DESC, competition_id, season_id LIMIT 1
),
scoped AS (SELECT f.* FROM fixtures f JOIN busiest USING (competition_id, season_id))
SELECT match_id, arg_max(match_date, last_updated) AS match_date, arg_max(home_team_id, last_updated) AS home_team_id,
  arg_max(away_team_id, last_updated) AS away_team_id, arg_max(home_score, last_updated) AS home_score,
  arg_max(away_score, last_updated) AS away_score, arg_max(match_status, last_updated) AS match_status, max(last_updated) AS last_updated
FROM scoped GROUP BY match_id
