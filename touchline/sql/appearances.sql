WITH ev AS (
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
)
SELECT match_id, player_id, player, team, team_id FROM apps
