SELECT coalesce(domain_l1, 'Unknown') AS domain, period, count(*) AS postings, min(salary_min) AS lowest,
       max(salary_max) AS highest, avg(salary_min + salary_max) / 2 AS mean_pay,
       median((salary_min + salary_max) / 2) AS median_pay
FROM current_postings JOIN salaries USING (feed_id)
WHERE currency = 'NPR' AND period IS NOT NULL AND salary_min IS NOT NULL
GROUP BY ALL
