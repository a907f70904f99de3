WITH flagged AS (
    SELECT 'remote' AS scenario, work_mode = 'Remote' AS passes, * FROM dated_rows
    UNION ALL SELECT 'nowhere', country = 'Nowhere', * FROM dated_rows
), cells AS (
    SELECT scenario, dimension, value, passes IS true AS passes, in_base, day, global_key
    FROM (SELECT *, passes OR count(*) FILTER (passes) OVER (PARTITION BY scenario) = 0 AS in_base FROM flagged)
    UNPIVOT (value FOR dimension IN (country, category_primary, employment_type, domain_l1, domain_l2, domain_l3))
), offered AS (
    SELECT scenario, dimension, value, count(DISTINCT (day, global_key)) FILTER (in_base) AS total_jobs,
           NOT bool_or(bool_or(passes)) OVER (PARTITION BY scenario, dimension) AS fell_back
    FROM cells
    GROUP BY scenario, dimension, value
    QUALIFY fell_back OR bool_or(passes)
)
SELECT scenario, dimension, value, total_jobs,
       total_jobs > 0 AND row_number() OVER (PARTITION BY scenario, dimension ORDER BY total_jobs DESC, value) <= 8 AS selected,
       fell_back
FROM offered
