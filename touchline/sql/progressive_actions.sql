SELECT id, match_id, type, player_id, CASE WHEN type = 'Pass' THEN (CASE WHEN len(location) >= 2 AND len(pass_end_location) >= 2 AND (location[1] IS NOT NULL AND isfinite(location[1])) AND (location[2] IS NOT NULL AND isfinite(location[2])) AND (pass_end_location[1] IS NOT NULL AND isfinite(pass_end_location[1])) AND (pass_end_location[2] IS NOT NULL AND isfinite(pass_end_location[2])) THEN location[1] >= 40.0 AND sqrt((120.0 - location[1]) * (120.0 - location[1]) + (40.0 - location[2]) * (40.0 - location[2])) - sqrt((120.0 - pass_end_location[1]) * (120.0 - pass_end_location[1]) + (40.0 - pass_end_location[2]) * (40.0 - pass_end_location[2])) >= 10.0 ELSE false END) ELSE (CASE WHEN len(location) >= 2 AND len(carry_end_location) >= 2 AND (location[1] IS NOT NULL AND isfinite(location[1])) AND (location[2] IS NOT NULL AND isfinite(location[2])) AND (carry_end_location[1] IS NOT NULL AND isfinite(carry_end_location[1])) AND (carry_end_location[2] IS NOT NULL AND isfinite(carry_end_location[2])) THEN location[1] >= 40.0 AND sqrt((120.0 - location[1]) * (120.0 - location[1]) + (40.0 - location[2]) * (40.0 - location[2])) - sqrt((120.0 - carry_end_location[1]) * (120.0 - carry_end_location[1]) + (40.0 - carry_end_location[2]) * (40.0 - carry_end_location[2])) >= 10.0 ELSE false END) END AS progressive FROM match_events WHERE type = 'Carry' OR (type = 'Pass' AND pass_outcome IS NULL)
