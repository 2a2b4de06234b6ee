WITH checked AS (
  SELECT *, json_valid(body) AS valid, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS safe FROM raw_event_files
)
SELECT file_name, landed_at, match_id, CASE WHEN valid THEN 'not_event_array' ELSE 'unparseable' END AS reason
FROM checked
WHERE NOT (valid AND json_type(safe) = 'ARRAY'
  AND coalesce((SELECT bool_and(json_type(x) = 'OBJECT') FROM unnest(json_extract(CASE WHEN json_type(safe) = 'ARRAY' THEN safe ELSE '[]' END, '$[*]')) AS t(x)), true))
