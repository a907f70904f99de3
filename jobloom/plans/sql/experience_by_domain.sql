SELECT category AS category_primary, l1 AS domain_l1,
       CASE WHEN min_years IS NULL THEN 'unstated' WHEN min_years < 1 THEN 'under 1' WHEN min_years < 3 THEN '1 to 3'
            WHEN min_years < 5 THEN '3 to 5' ELSE '5 or more' END AS band,
       count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY category, l1) AS share
FROM current_postings JOIN roles USING (role_text) JOIN experiences USING (feed_id)
GROUP BY category, l1, band
