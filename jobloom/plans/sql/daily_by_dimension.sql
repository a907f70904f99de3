SELECT dimension, value, day, count(DISTINCT global_key) AS jobs, count(*) AS row_count
FROM (SELECT * REPLACE (source_name AS source) FROM dated_rows)
UNPIVOT (value FOR dimension IN (
    source, country, category_primary, work_mode, employment_type, domain_l1, domain_l2, domain_l3))
GROUP BY ALL
