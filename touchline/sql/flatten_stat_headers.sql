WITH parts AS (
  SELECT stat_table, col_pos, header_group, header_stat,
    regexp_replace(header_group, '^\s+|\s+$', '', 'g') AS g, regexp_replace(header_stat, '^\s+|\s+$', '', 'g') AS s
  FROM provider_headers
), kept AS (
  SELECT *, (g = '' OR lower(g) LIKE 'unnamed%') AS drop_g, (s = '' OR lower(s) LIKE 'unnamed%') AS drop_s FROM parts
), joined AS (
  SELECT *, CASE WHEN drop_g AND drop_s THEN header_group || ' ' || header_stat
                 ELSE concat_ws(' ', CASE WHEN NOT drop_g THEN g END, CASE WHEN NOT drop_s THEN s END) END AS j FROM kept
), named AS (
  SELECT stat_table, col_pos,
    array_to_string(list_filter(string_split_regex(lower(regexp_replace(replace(replace(replace(replace(regexp_replace(j, '^\s+|\s+$', '', 'g'), '%', ' pct'), '+', ' plus '), '/', ' '), '-', ' '), '^\s+|\s+$', '', 'g')), '\s+'), lambda x: x != ''), '_') AS name
  FROM joined
)
SELECT stat_table, col_pos, name, row_number() OVER (PARTITION BY stat_table, name ORDER BY col_pos) = 1 AS keep FROM named
