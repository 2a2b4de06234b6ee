WITH totals AS (
  SELECT player_id,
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
  FROM match_events WHERE player_id IS NOT NULL GROUP BY player_id
)
SELECT player_id, np_goals, npxg, shots, assists, key_passes, passes_attempted, passes_completed, tackles_won, interceptions, blocks FROM totals
