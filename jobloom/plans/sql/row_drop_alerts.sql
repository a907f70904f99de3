WITH landings AS (
    SELECT DISTINCT portal, (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day, feed_id FROM posting_feed
), calendar AS (
    SELECT portal,
           unnest(generate_series(min(landed_day), (SELECT max(landed_day) FROM landings), INTERVAL 1 DAY))::DATE AS landed_day
    FROM landings
    GROUP BY portal
), days AS (
    SELECT portal, landed_day, count(feed_id) AS row_count,
           CASE WHEN row_number() OVER by_day > 7 THEN avg(row_count) OVER (by_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS baseline
    FROM calendar LEFT JOIN landings USING (portal, landed_day)
    GROUP BY portal, landed_day
    WINDOW by_day AS (PARTITION BY portal ORDER BY landed_day)
)
SELECT *, (row_count < baseline / 2) IS true AS alert FROM days
