WITH filtered AS (
    SELECT * FROM (
        SELECT day, regexp_replace(COLUMNS(* EXCLUDE day), '^(|None|nan|<NA>)$', 'Unknown')
        FROM (SELECT seen_at::DATE AS day, trimmed.source, trimmed.country, trimmed.work_mode FROM master_rows)
    )
    WHERE day IS NOT NULL AND country IN ('Tavrenia', 'Orlund', 'Unknown') AND work_mode IN ('Remote', 'Hybrid', 'Unknown')
)
SELECT 'overall' AS view, 'overall' AS series, day, count(*) AS jobs FROM filtered GROUP BY day
UNION ALL
SELECT 'compare', source, day, count(*) FROM filtered WHERE source IN ('alder', 'cedar', 'Unknown') GROUP BY source, day
