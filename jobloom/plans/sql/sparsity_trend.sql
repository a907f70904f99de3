WITH cells AS (
    SELECT feed_id, portal, (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day,
           column_name IN ('job_id', 'title', 'company', 'location', 'posted_date', 'job_url', 'source', 'scraped_at') AS core,
           if(coalesce(raw, '') SIMILAR TO '[\t-\r\x85\pZ]*|Non|non|N/A|na|NA|-|—|None|NONE|nan|<NA>|<na>|NaN|NULL|null', 100, 0) AS missing
    FROM (SELECT DISTINCT * EXCLUDE (cycle_id, description, industry) FROM posting_feed)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (feed_id, portal, landed_at))))
)
SELECT portal, landed_day, count(DISTINCT feed_id) AS row_count, avg(missing) AS overall_sparsity,
       avg(missing) FILTER (core) AS core_sparsity,
       lag(core_sparsity) OVER (PARTITION BY portal ORDER BY landed_day) AS previous_core_sparsity
FROM cells
GROUP BY portal, landed_day
