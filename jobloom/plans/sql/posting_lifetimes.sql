SELECT global_key, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(DISTINCT feed_id) AS sightings,
       count(DISTINCT cycle_id) AS cycles, count(DISTINCT day) AS days_seen,
       coalesce(max(gap), 0)::INTEGER AS longest_gap_days,
       max(seen_at) >= max(max(seen_at)) OVER () - INTERVAL 7 DAY AS still_listed
FROM (SELECT *, day - lag(day) OVER (PARTITION BY global_key ORDER BY day) AS gap FROM dated_rows)
GROUP BY global_key
