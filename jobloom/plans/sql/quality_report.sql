-- Every column but generated_at, which is the time of the run.
WITH counted AS (
    SELECT dataset, column_name, count(*) AS cells, count(*) FILTER (missing) AS missing,
           column_name IN ('job_id', 'title', 'company', 'location', 'posted_date', 'job_url', 'source', 'scraped_at') AS core
    FROM dataset_cells
    GROUP BY dataset, column_name
)
SELECT dataset, max(cells) AS row_count, count(*)::INTEGER AS column_count,
       floor(10000 * sum(missing) / sum(cells) + 0.5) / 100 AS overall_sparsity,
       floor(10000 * sum(missing) FILTER (core) / sum(cells) FILTER (core) + 0.5) / 100 AS core_sparsity,
       floor(10000 * sum(missing) FILTER (NOT core) / sum(cells) FILTER (NOT core) + 0.5) / 100 AS optional_sparsity,
       count(*) FILTER (missing > 0.7 * cells)::INTEGER AS sparse_columns
FROM counted
GROUP BY dataset
