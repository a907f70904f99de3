WITH spans AS (
    SELECT min(dated_rows.day) AS first_day, max(dated_rows.day) AS last_day,
           coalesce(any_value(current_postings.domain_l1), 'Unknown') AS domain
    FROM dated_rows JOIN current_postings USING (global_key)
    GROUP BY global_key
)
SELECT day, domain, count(*) AS open_postings, count(*) FILTER (day = first_day) AS opened,
       count(*) FILTER (day = last_day) AS last_seen, avg(day - first_day) AS mean_age_days
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans)
GROUP BY day, domain
