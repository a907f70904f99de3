WITH filtered AS (
    SELECT clean.country, clean.global_key, seen_at::DATE AS day FROM master_rows
    WHERE seen_at IS NOT NULL AND clean.category_primary = 'IT' AND clean.employment_type IN ('Full-time', 'Full Time', 'Contract')
), points AS (
    SELECT if((SELECT count(country) FROM filtered) > 0, country, 'overall') AS series, day,
           if((SELECT count(global_key) FROM filtered) > 0, count(DISTINCT global_key), count(*)) AS jobs
    FROM filtered
    GROUP BY country, day
), ranks AS (
    SELECT series, row_number() OVER (ORDER BY sum(jobs) DESC, series)::INTEGER AS series_rank
    FROM points WHERE series IS NOT NULL GROUP BY series
)
SELECT series, day, series_rank, jobs, (SELECT count(*) FROM filtered) AS filtered_rows,
       (SELECT count(seen_at) FROM master_rows) AS total_rows
FROM points JOIN ranks USING (series)
WHERE series_rank <= 8
