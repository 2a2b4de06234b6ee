WITH listed AS (
  SELECT match_id, arg_max(competition_id, last_updated) AS competition_id, arg_max(season_id, last_updated) AS season_id FROM fixtures GROUP BY match_id
),
ev AS (
  SELECT *, CAST(split_part(timestamp, ':', 1) AS BIGINT) * 3600000 + CAST(split_part(timestamp, ':', 2) AS BIGINT) * 60000
      + CAST(CAST(split_part(timestamp, ':', 3) AS DECIMAL(12,3)) * 1000 AS BIGINT) AS clock_ms FROM match_events
),
lengths AS (
  SELECT match_id,
    max(CASE WHEN type = 'Half End' AND period = 1 THEN clock_ms END) AS h1,
    max(CASE WHEN type = 'Half End' AND period = 2 THEN clock_ms END) AS h2
  FROM ev GROUP BY match_id
),
timed AS (
  SELECT ev.*, lengths.h1, lengths.h2,
    CASE WHEN period = 1 THEN clock_ms ELSE lengths.h1 + clock_ms END AS elapsed_ms,
    lengths.h1 + lengths.h2 AS end_ms
  FROM ev JOIN lengths USING (match_id)
),
apps AS (
  SELECT match_id, player_id,
    first(player ORDER BY period, elapsed_ms NULLS LAST, index) FILTER (WHERE player IS NOT NULL) AS player,
    first(team ORDER BY period, elapsed_ms NULLS LAST, index) FILTER (WHERE team IS NOT NULL) AS team,
    first(team_id ORDER BY period, elapsed_ms NULLS LAST, index) FILTER (WHERE team_id IS NOT NULL) AS team_id,
    max(end_ms) AS end_ms
  FROM timed WHERE player_id IS NOT NULL GROUP BY match_id, player_id
),
came AS (
  SELECT match_id, substitution_replacement_id AS player_id, min(index) AS came_at FROM match_events WHERE type = 'Substitution' GROUP BY ALL
),
went AS (
  SELECT match_id, player_id, min(index) AS left_at FROM match_events
  WHERE type = 'Substitution' OR foul_committed_card IN ('Red Card', 'Second Yellow') OR bad_behaviour_card IN ('Red Card', 'Second Yellow') GROUP BY ALL
),
shots AS (
  SELECT id, match_id, index, team_id, max(CASE WHEN isnan(coalesce(shot_statsbomb_xg, 0)) THEN 0 ELSE coalesce(shot_statsbomb_xg, 0) END) AS xg
  FROM match_events WHERE type = 'Shot' AND period <> 5 GROUP BY ALL
),
played AS (
  SELECT competition_id, season_id, a.team_id, a.player_id, a.match_id,
    (SELECT coalesce(sum(xg), 0) FROM shots s WHERE s.match_id = a.match_id AND s.team_id = a.team_id AND s.index > coalesce(c.came_at, -1) AND s.index < coalesce(w.left_at, 2147483647)) AS xg_for,
    (SELECT coalesce(sum(xg), 0) FROM shots s WHERE s.match_id = a.match_id AND s.team_id <> a.team_id AND s.index > coalesce(c.came_at, -1) AND s.index < coalesce(w.left_at, 2147483647)) AS xg_against
  FROM apps a JOIN listed USING (match_id) LEFT JOIN came c ON c.match_id = a.match_id AND c.player_id = a.player_id
    LEFT JOIN went w ON w.match_id = a.match_id AND w.player_id = a.player_id
),
teams AS (
  SELECT competition_id, season_id, t.team_id,
    sum((SELECT coalesce(sum(xg), 0) FROM shots s WHERE s.match_id = t.match_id AND s.team_id = t.team_id)) AS team_xg_for,
    sum((SELECT coalesce(sum(xg), 0) FROM shots s WHERE s.match_id = t.match_id AND s.team_id <> t.team_id)) AS team_xg_against
  FROM (SELECT DISTINCT match_id, team_id FROM match_events) t JOIN listed USING (match_id) GROUP BY ALL
)
SELECT competition_id, season_id, team_id, player_id, count(*) AS matches, sum(xg_for) AS xg_for, sum(xg_against) AS xg_against,
  any_value(team_xg_for) AS team_xg_for, any_value(team_xg_against) AS team_xg_against
FROM played JOIN teams USING (competition_id, season_id, team_id) GROUP BY competition_id, season_id, team_id, player_id
