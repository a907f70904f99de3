SELECT day, count(DISTINCT global_key) AS overall,
       nullif(count(DISTINCT global_key) FILTER (work_mode = 'Remote'), 0) AS remote,
       nullif(count(DISTINCT global_key) FILTER (work_mode = 'Hybrid'), 0) AS hybrid,
       nullif(count(DISTINCT global_key) FILTER (work_mode = 'On-site'), 0) AS on_site
FROM dated_rows
GROUP BY day
