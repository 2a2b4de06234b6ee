WITH latest AS (
  SELECT match_id, arg_max(competition_id, last_updated) AS competition_id, arg_max(season_id, last_updated) AS season_id
  FROM fixtures GROUP BY match_id
),
ev AS (
  SELECT e.*, l.competition_id, l.season_id, CAST(split_part(timestamp, ':', 1) AS BIGINT) * 3600000 + CAST(split_part(timestamp, ':', 2) AS BIGINT) * 60000
      + CAST(CAST(split_part(timestamp, ':', 3) AS DECIMAL(12,3)) * 1000 AS BIGINT) AS clock_ms FROM match_events e JOIN latest l USING (match_id)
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
bound_rows AS (
  SELECT match_id, substitution_replacement_id AS player_id, elapsed_ms AS on_ms, CAST(NULL AS BIGINT) AS off_ms, CAST(NULL AS BIGINT) AS card_ms
  FROM timed WHERE type = 'Substitution' AND substitution_replacement_id IS NOT NULL
  UNION ALL
  SELECT match_id, player_id, NULL, elapsed_ms, NULL FROM timed WHERE type = 'Substitution' AND player_id IS NOT NULL
  UNION ALL
  SELECT match_id, player_id, NULL, NULL, elapsed_ms FROM timed
  WHERE player_id IS NOT NULL AND (foul_committed_card IN ('Red Card', 'Second Yellow') OR bad_behaviour_card IN ('Red Card', 'Second Yellow'))
),
bounds AS (
  SELECT match_id, player_id, min(on_ms) AS on_ms, min(off_ms) AS off_ms, min(card_ms) AS card_ms
  FROM bound_rows GROUP BY match_id, player_id
),
mm AS (
  SELECT a.*, b.on_ms, b.off_ms AS sub_off_ms, b.card_ms,
    CASE WHEN b.card_ms IS NULL THEN coalesce(b.off_ms, a.end_ms)
         WHEN coalesce(b.off_ms, a.end_ms) IS NULL THEN b.card_ms
         ELSE least(coalesce(b.off_ms, a.end_ms), b.card_ms) END AS off_ms
  FROM apps a LEFT JOIN bounds b USING (match_id, player_id)
),
mm2 AS (
  SELECT *, CASE WHEN off_ms IS NULL THEN NULL ELSE greatest(off_ms - coalesce(on_ms, 0), 0) END AS minutes_ms FROM mm
),
totals AS (
  SELECT competition_id, season_id, player_id,
    CAST(count_if(type = 'Shot' AND shot_outcome = 'Goal' AND (shot_type IS NULL OR shot_type != 'Penalty')) AS BIGINT) AS np_goals,
    coalesce(sum(CASE WHEN type = 'Shot' AND (shot_type IS NULL OR shot_type != 'Penalty') THEN coalesce(shot_statsbomb_xg, 0.0) END), 0.0) AS npxg,
    CAST(count_if(type = 'Shot') AS BIGINT) AS shots,
    CAST(count_if(pass_goal_assist IS TRUE) AS BIGINT) AS assists,
    CAST(count_if(pass_shot_assist IS TRUE OR pass_goal_assist IS TRUE) AS BIGINT) AS key_passes,
    CAST(count_if(type = 'Pass') AS BIGINT) AS passes_attempted,
    CAST(count_if(type = 'Pass' AND pass_outcome IS NULL) AS BIGINT) AS passes_completed,
    CAST(count_if(type = 'Duel' AND duel_type = 'Tackle' AND duel_outcome IN ('Won', 'Success In Play', 'Success Out')) AS BIGINT) AS tackles_won,
    CAST(count_if(type = 'Interception') AS BIGINT) AS interceptions,
    CAST(count_if(type = 'Block') AS BIGINT) AS blocks,
    CAST(count_if(type = 'Pass' AND pass_outcome IS NULL AND (CASE WHEN len(location) >= 2 AND len(pass_end_location) >= 2 AND (location[1] IS NOT NULL AND isfinite(location[1])) AND (location[2] IS NOT NULL AND isfinite(location[2])) AND (pass_end_location[1] IS NOT NULL AND isfinite(pass_end_location[1])) AND (pass_end_location[2] IS NOT NULL AND isfinite(pass_end_location[2])) THEN location[1] >= 40.0 AND sqrt((120.0 - location[1]) * (120.0 - location[1]) + (40.0 - location[2]) * (40.0 - location[2])) - sqrt((120.0 - pass_end_location[1]) * (120.0 - pass_end_location[1]) + (40.0 - pass_end_location[2]) * (40.0 - pass_end_location[2])) >= 10.0 ELSE false END)) AS BIGINT) AS progressive_passes,
    CAST(count_if(type = 'Carry' AND (CASE WHEN len(location) >= 2 AND len(carry_end_location) >= 2 AND (location[1] IS NOT NULL AND isfinite(location[1])) AND (location[2] IS NOT NULL AND isfinite(location[2])) AND (carry_end_location[1] IS NOT NULL AND isfinite(carry_end_location[1])) AND (carry_end_location[2] IS NOT NULL AND isfinite(carry_end_location[2])) THEN location[1] >= 40.0 AND sqrt((120.0 - location[1]) * (120.0 - location[1]) + (40.0 - location[2]) * (40.0 - location[2])) - sqrt((120.0 - carry_end_location[1]) * (120.0 - carry_end_location[1]) + (40.0 - carry_end_location[2]) * (40.0 - carry_end_location[2])) >= 10.0 ELSE false END)) AS BIGINT) AS progressive_carries,
    CAST(count_if(type = 'Dribble' AND dribble_outcome = 'Complete') AS BIGINT) AS successful_dribbles
  FROM ev WHERE player_id IS NOT NULL GROUP BY competition_id, season_id, player_id
),
season AS (
  SELECT competition_id, season_id, player_id,
    first(player ORDER BY match_id, period, elapsed_ms NULLS LAST, index) FILTER (WHERE player IS NOT NULL) AS player
  FROM timed WHERE player_id IS NOT NULL GROUP BY competition_id, season_id, player_id
),
season_minutes AS (
  SELECT l.competition_id, l.season_id, m.player_id, coalesce(sum(m.minutes_ms), 0) / 60000.0 AS minutes
  FROM mm2 m JOIN latest l USING (match_id) GROUP BY l.competition_id, l.season_id, m.player_id
),
positions AS (
  SELECT competition_id, season_id, player_id, arg_min(position, (-n, position)) AS position FROM (
    SELECT competition_id, season_id, player_id, position, count(*) AS n FROM ev
    WHERE player_id IS NOT NULL AND position IS NOT NULL AND position != 'Substitute' GROUP BY ALL
  ) GROUP BY competition_id, season_id, player_id
),
ps AS (
  SELECT s.competition_id, s.season_id, s.player, s.player_id, p.position, m.minutes, t.np_goals, t.npxg, t.shots, t.assists, t.key_passes, t.passes_attempted, t.passes_completed, t.tackles_won, t.interceptions, t.blocks, CASE WHEN t.passes_attempted > 0 THEN 100.0 * t.passes_completed / t.passes_attempted END AS pass_completion_pct, CASE WHEN m.minutes > 0 THEN t.np_goals * 90.0 / m.minutes END AS np_goals_per90, CASE WHEN m.minutes > 0 THEN t.npxg * 90.0 / m.minutes END AS npxg_per90, CASE WHEN m.minutes > 0 THEN t.shots * 90.0 / m.minutes END AS shots_per90, CASE WHEN m.minutes > 0 THEN t.assists * 90.0 / m.minutes END AS assists_per90, CASE WHEN m.minutes > 0 THEN t.key_passes * 90.0 / m.minutes END AS key_passes_per90, CASE WHEN m.minutes > 0 THEN t.passes_attempted * 90.0 / m.minutes END AS passes_attempted_per90, CASE WHEN m.minutes > 0 THEN t.passes_completed * 90.0 / m.minutes END AS passes_completed_per90, CASE WHEN m.minutes > 0 THEN t.tackles_won * 90.0 / m.minutes END AS tackles_won_per90, CASE WHEN m.minutes > 0 THEN t.interceptions * 90.0 / m.minutes END AS interceptions_per90, CASE WHEN m.minutes > 0 THEN t.blocks * 90.0 / m.minutes END AS blocks_per90, t.progressive_passes, t.progressive_carries, t.successful_dribbles, CASE WHEN m.minutes > 0 THEN t.progressive_passes * 90.0 / m.minutes END AS progressive_passes_per90, CASE WHEN m.minutes > 0 THEN t.progressive_carries * 90.0 / m.minutes END AS progressive_carries_per90, CASE WHEN m.minutes > 0 THEN t.successful_dribbles * 90.0 / m.minutes END AS successful_dribbles_per90
  FROM season s JOIN season_minutes m USING (competition_id, season_id, player_id)
  JOIN totals t USING (competition_id, season_id, player_id) LEFT JOIN positions p USING (competition_id, season_id, player_id)
),
groups AS (
  SELECT * FROM (VALUES
    ('Center Forward', 'Forward'), ('Left Center Forward', 'Forward'), ('Right Center Forward', 'Forward'),
    ('Left Wing', 'Forward'), ('Right Wing', 'Forward'),
    ('Center Attacking Midfield', 'Midfielder'), ('Left Midfield', 'Midfielder'), ('Right Midfield', 'Midfielder'),
    ('Left Center Midfield', 'Midfielder'), ('Right Center Midfield', 'Midfielder'), ('Center Defensive Midfield', 'Midfielder'),
    ('Left Defensive Midfield', 'Midfielder'), ('Right Defensive Midfield', 'Midfielder'),
    ('Left Back', 'Defender'), ('Right Back', 'Defender'), ('Left Center Back', 'Defender'), ('Right Center Back', 'Defender'),
    ('Goalkeeper', 'Goalkeeper')
  ) AS g(position, position_group)
),
pools AS (SELECT ps.*, g.position_group FROM ps JOIN groups g USING (position) WHERE ps.minutes >= 900),
long AS (SELECT competition_id, season_id, player_id, position_group, 'np_goals_per90' AS metric, np_goals_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'npxg_per90' AS metric, npxg_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'shots_per90' AS metric, shots_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'assists_per90' AS metric, assists_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'key_passes_per90' AS metric, key_passes_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'pass_completion_pct' AS metric, pass_completion_pct AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'progressive_passes_per90' AS metric, progressive_passes_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'progressive_carries_per90' AS metric, progressive_carries_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'successful_dribbles_per90' AS metric, successful_dribbles_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'tackles_won_per90' AS metric, tackles_won_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'interceptions_per90' AS metric, interceptions_per90 AS value FROM pools UNION ALL SELECT competition_id, season_id, player_id, position_group, 'blocks_per90' AS metric, blocks_per90 AS value FROM pools)
SELECT competition_id, season_id, player_id, metric, position_group, value,
  CASE WHEN value IS NULL THEN NULL ELSE
    ((rank() OVER (PARTITION BY competition_id, season_id, position_group, metric, (value IS NULL) ORDER BY value)
      + count(value) OVER (PARTITION BY competition_id, season_id, position_group, metric, (value IS NULL) ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0)
    / count(value) OVER (PARTITION BY competition_id, season_id, position_group, metric) * 100.0 END AS percentile,
  count(value) OVER (PARTITION BY competition_id, season_id, position_group, metric) AS n
FROM long
