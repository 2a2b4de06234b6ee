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
)
SELECT id, match_id, period, timestamp, h1 / 1000.0 AS first_half_s, h2 / 1000.0 AS second_half_s FROM timed
