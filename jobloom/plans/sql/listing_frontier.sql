WITH searches AS (
    SELECT 'cedar' AS portal, target_id, coalesce(country, 'Unknown') AS country, geo_id
    FROM (
        SELECT target_id, nullif(regexp_replace(COLUMNS(['country', 'geo_id']), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
        FROM search_targets
    )
    WHERE geo_id IS NOT NULL
    UNION ALL VALUES ('alder', NULL, 'Tavrenia', NULL), ('birch', NULL, 'Tavrenia', NULL)
), wanted AS (
    SELECT *, unnest([1, 2, 3, 4]) AS page_no FROM searches
)
SELECT wanted.portal, wanted.target_id, wanted.page_no, country,
       CASE wanted.portal
           WHEN 'alder' THEN 'https://alder.example/search?limit=30&offset=' || wanted.page_no
           WHEN 'birch' THEN 'https://www.birch.example/jobs?page=' || wanted.page_no
           ELSE 'https://www.cedar.example/jobs/search/?geoId=' || geo_id || '&location='
                || replace(url_encode(country), '%20', '+') || '&sortBy=R&start=' || (25 * (wanted.page_no - 1))
       END AS url,
       count(listing_id) AS fetches, max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched_at
FROM wanted
LEFT JOIN listing_pages AS fetched ON fetched.portal = wanted.portal AND fetched.page_no = wanted.page_no
    AND (wanted.portal <> 'cedar' OR fetched.target_id = wanted.target_id)
GROUP BY ALL
