WITH once AS (
  SELECT *, CAST(split_part(timestamp, ':', 1) AS BIGINT) * 3600000 + CAST(split_part(timestamp, ':', 2) AS BIGINT) * 60000
      + CAST(CAST(split_part(timestamp, ':', 3) AS DECIMAL(12,3)) * 1000 AS BIGINT) AS clock_ms,
    CASE WHEN type = 'Shot' AND NOT isnan(coalesce(shot_statsbomb_xg, 0)) THEN coalesce(shot_statsbomb_xg, 0) ELSE 0 END AS shot_xg
  FROM match_events QUALIFY row_number() OVER (PARTITION BY id) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY index, id)
    - row_number() OVER (PARTITION BY match_id, possession, possession_team_id, period ORDER BY index, id) AS run,
    row_number() OVER (PARTITION BY match_id ORDER BY index, id) AS place,
    max(CASE WHEN type = 'Half End' AND period = 1 THEN clock_ms END) OVER (PARTITION BY match_id) AS h1
  FROM once
)
SELECT match_id, CAST(row_number() OVER (PARTITION BY match_id ORDER BY min(place)) AS INT) AS chain, period, possession_team_id AS team_id, count(*) AS n_events,
  (max(CASE WHEN period = 1 THEN clock_ms ELSE h1 + clock_ms END) - min(CASE WHEN period = 1 THEN clock_ms ELSE h1 + clock_ms END)) / 1000.0 AS seconds,
  first(location[1] ORDER BY place) FILTER (WHERE team_id = possession_team_id AND isfinite(location[1])) AS start_x,
  count(*) FILTER (WHERE team_id = possession_team_id AND type = 'Pass' AND pass_outcome IS NULL) AS completed_passes,
  coalesce(sum(shot_xg) FILTER (WHERE team_id = possession_team_id), 0) AS xg,
  CASE WHEN bool_or(team_id = possession_team_id AND type = 'Shot' AND shot_outcome IS NOT DISTINCT FROM 'Goal') THEN 'goal'
    WHEN bool_or(team_id = possession_team_id AND type = 'Shot') THEN 'shot' ELSE 'none' END AS outcome
FROM numbered GROUP BY match_id, possession, possession_team_id, period, run
