SELECT day, count(*) AS row_count, count(DISTINCT job_url) AS distinct_keys,
       if(sum(count(job_url)) OVER () > 0, distinct_keys, row_count) AS jobs
FROM dated_rows
GROUP BY day
