WITH options AS (
    SELECT DISTINCT facet, if(cell NOT IN ('', 'None', 'nan', '<NA>'), cell, 'Unknown') AS value
    FROM (SELECT trimmed.* FROM dated_rows)
    UNPIVOT INCLUDE NULLS (cell FOR facet IN (
        country, category_primary, source, employment_type, work_mode, "position", type, company, location))
)
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY nullif(value, 'Unknown') NULLS LAST) AS option_no
FROM options
