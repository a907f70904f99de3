WITH counts AS (
    SELECT count(*) AS total_rows,
           count(*) AS "none",
           count(*) FILTER (country IN ('Orlund', 'Côte Varenne')) AS country,
           count(*) FILTER (category_primary = 'IT') AS category,
           count(*) FILTER (work_mode IN ('Remote', 'Hybrid')) AS work_mode,
           count(*) FILTER (contains(lower(title), 'c++')) AS keyword,
           count(*) FILTER (regexp_matches(title, 'data (engineer|science)|devops', 'i')) AS pattern,
           count(*) FILTER (category_primary = 'IT' AND work_mode IN ('Remote', 'Hybrid')
                            AND regexp_matches(title, 'data (engineer|science)|devops', 'i')) AS combined
    FROM dated_rows
)
SELECT filter_name, matching_rows, total_rows
FROM counts UNPIVOT (matching_rows FOR filter_name IN (COLUMNS(* EXCLUDE total_rows)))
