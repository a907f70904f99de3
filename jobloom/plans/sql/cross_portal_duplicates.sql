SELECT title, company, location, count(*) AS postings, string_agg(DISTINCT portal, ',' ORDER BY portal) AS portals,
       first(global_key ORDER BY seen_at DESC NULLS LAST, feed_id DESC) AS newest_key
FROM (
    SELECT global_key, portal, seen_at, feed_id,
           lower(regexp_replace(COLUMNS(['title', 'company', 'location']), '[\t-\r\x85\pZ]+', ' ', 'g'))
    FROM current_postings
)
WHERE title || company || location IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT portal) > 1
