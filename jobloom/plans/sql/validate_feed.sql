WITH delivered AS (
    SELECT feed_id, portal, portal_key, scraped_at, seen_at, raw, count(*) AS deliveries FROM feed_rows GROUP BY ALL
), faults AS (
    SELECT *, 'no_key' AS fault, if(portal = 'cedar', raw.job_id, raw.job_url) AS raw_value FROM delivered WHERE portal_key IS NULL
    UNION ALL SELECT *, 'no_time', raw.scraped_at FROM delivered WHERE scraped_at IS NULL
    UNION ALL SELECT *, 'bad_time', raw.scraped_at FROM delivered WHERE scraped_at IS NOT NULL AND seen_at IS NULL
    UNION ALL SELECT *, 'repeat', NULL FROM delivered WHERE deliveries > 1
)
SELECT feed_id, fault, portal, raw_value, deliveries, portal_key IS NULL AS rejected FROM faults
