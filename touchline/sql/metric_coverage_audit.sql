WITH wanted AS (
  SELECT * FROM (VALUES ('xG', 'expected'), ('npxG', 'expected'), ('xAG', 'expected'), ('PrgC', 'progress'), ('PrgP', 'progress'), ('PrgR', 'progress')) AS w(wanted, hint)
), per AS (
  SELECT t.stat_table, w.wanted,
    bool_or(h.header_stat = w.wanted) AS found,
    bool_or(contains(lower(h.header_group), w.hint)) AS group_present
  FROM (SELECT DISTINCT stat_table FROM provider_headers) t CROSS JOIN wanted w JOIN provider_headers h ON h.stat_table = t.stat_table
  GROUP BY t.stat_table, w.wanted
)
SELECT stat_table, wanted, found, group_present, bool_and(found) OVER (PARTITION BY stat_table) AS gate FROM per
