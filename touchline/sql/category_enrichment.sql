SELECT CAST(row_number() OVER (ORDER BY c.ordinal, m.ordinal, m.metric) AS INTEGER) AS seq, m.metric, m.label, m.category_key,
  c.label AS category_label, c.color
FROM chart_metrics m JOIN metric_categories c USING (category_key)
