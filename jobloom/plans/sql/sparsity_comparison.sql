WITH counted AS (
    SELECT dataset, column_name, count(*) AS cells,
           count(*) FILTER (raw IS NULL OR raw IN ('Non', 'non', '') AND column_name IN (
               'company', 'company_link', 'location', 'posted_date', 'num_applicants', 'work_mode', 'employment_type',
               'position', 'type', 'compensation', 'commitment', 'skills', 'category_primary')) AS missing
    FROM dataset_cells
    WHERE dataset <> 'master'
    GROUP BY dataset, column_name
)
SELECT dataset AS portal, max(cells) AS row_count, count(*)::INTEGER AS column_count,
       floor(10000 * sum(missing) / sum(cells) + 0.5) / 100 AS overall_sparsity,
       count(*) FILTER (missing > 0.7 * cells)::INTEGER AS sparse_columns
FROM counted
GROUP BY dataset
