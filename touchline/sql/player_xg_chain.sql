WITH listed AS (
  SELECT match_id, arg_max(competition_id, last_updated) AS competition_id, arg_max(season_id, last_updated) AS season_id FROM fixtures GROUP BY match_id
),
once AS (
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
),
own AS (SELECT * FROM numbered WHERE team_id = possession_team_id AND period <> 5),
chains AS (SELECT match_id, possession, possession_team_id, period, run, sum(shot_xg) AS xg FROM own GROUP BY ALL),
players AS (
  SELECT match_id, possession, possession_team_id, period, run, player_id,
    bool_or(type = 'Shot' OR coalesce(pass_shot_assist, false) OR coalesce(pass_goal_assist, false)) AS finished
  FROM own WHERE player_id IS NOT NULL GROUP BY ALL HAVING bool_or(type IN ('Pass', 'Carry', 'Dribble', 'Shot'))
)
SELECT competition_id, season_id, player_id, count(*) AS chains, sum(xg) AS xg_chain, sum(CASE WHEN finished THEN 0 ELSE xg END) AS xg_buildup
FROM players JOIN chains USING (match_id, possession, possession_team_id, period, run) JOIN listed USING (match_id)
GROUP BY competition_id, season_id, player_id
