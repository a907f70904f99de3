SELECT panel, coalesce(value, 'Unknown') AS label,
       row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label)::INTEGER AS rank, count(*) AS jobs
FROM (SELECT location, company, category_primary, country FROM current_postings WHERE seen_at IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR panel IN (COLUMNS(*)))
GROUP BY panel, label
QUALIFY rank <= if(panel = 'country', 20, 10)
