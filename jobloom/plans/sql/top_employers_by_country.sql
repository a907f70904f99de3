SELECT country, employer, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, employer)::INTEGER AS rank,
       count(*) AS postings, count(*) FILTER (category_primary = 'IT') AS it_postings,
       count(*) FILTER (lower(work_mode) = 'remote') AS remote_postings, count(DISTINCT portal) AS portals
FROM (
    SELECT * REPLACE (coalesce(country, 'Unknown') AS country),
           lower(regexp_replace(company, '[\t-\r\x85\pZ]+', ' ', 'g')) AS employer
    FROM current_postings
    WHERE company IS NOT NULL
)
GROUP BY country, employer
QUALIFY rank <= 10
