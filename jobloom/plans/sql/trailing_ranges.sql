WITH ranges AS (
    SELECT range_name, (SELECT max(seen_at) FROM dated_rows) - to_days(try_cast(range_name AS INTEGER)) AS cutoff
    FROM (VALUES ('7'), ('30'), ('90'), ('all')) AS names(range_name)
)
SELECT range_name, cutoff, count(feed_id) AS row_count, count(DISTINCT global_key) AS postings,
       count(DISTINCT day) AS active_days
FROM ranges LEFT JOIN dated_rows ON cutoff IS NULL OR seen_at >= cutoff
GROUP BY ALL
