SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY lower(value), value) AS option_no, count(*) AS row_count
FROM (SELECT source, country, category_primary, work_mode, employment_type FROM dated_rows)
UNPIVOT (value FOR facet IN (COLUMNS(*)))
GROUP BY facet, value
