WITH base AS (
    SELECT record_no, seen_at FROM master_rows WHERE seen_at >= (SELECT max(seen_at) - INTERVAL 30 DAY FROM master_rows)
), cells AS (
    SELECT column_name, seen_at,
           nullif(regexp_replace(trimmed, '^(Non|non|N/A|na|NA|-|—|None|NONE|nan|<na>|NaN)$', ''), '') AS value
    FROM base JOIN master_fields USING (record_no)
), labels AS (
    SELECT column_name AS panel, coalesce(value, 'Unknown') AS label
    FROM cells WHERE column_name IN ('location', 'company', 'category_primary', 'source', 'country')
    UNION ALL
    SELECT 'keyword', word
    FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z0-9+#.]{2,}')) AS word FROM cells WHERE column_name = 'title')
    WHERE word NOT SIMILAR TO '\d+' AND word NOT IN (SELECT word FROM stop_words)
)
SELECT panel, label, row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label)::INTEGER AS rank, count(*) AS jobs
FROM labels
GROUP BY panel, label
QUALIFY rank <= CASE WHEN panel = 'keyword' THEN 15 WHEN panel IN ('source', 'country') THEN 20 ELSE 10 END
UNION ALL
SELECT 'daily', seen_at::DATE::VARCHAR AS day, row_number() OVER (ORDER BY day)::INTEGER,
       if(sum(count(value)) OVER () > 0, count(DISTINCT value), count(*))
FROM cells WHERE column_name = 'global_key' GROUP BY day
UNION ALL SELECT 'status', 'loaded', 1, count(*) FROM master_rows
UNION ALL SELECT 'status', 'in_range', 2, count(*) FROM base
