-- Every cell of the audited tables as text. A numeric NaN is null.
WITH texts AS (
    SELECT 'alder' AS dataset, * FROM (
        SELECT * EXCLUDE (row_no) REPLACE (nullif(tax_confidence::VARCHAR, 'nan') AS tax_confidence) FROM stored_alder
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'birch', * FROM (SELECT * EXCLUDE (row_no) FROM stored_birch) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cedar', * FROM (SELECT * EXCLUDE (row_no) FROM stored_cedar) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'master', column_name, raw FROM master_fields
)
SELECT *,
       raw IS NULL
       OR regexp_full_match(raw, '[\t-\r\x85\pZ]*|Non|non|N/A|na|NA|-|—|None|NONE|nan|<NA>|<na>|NaN|NULL|null') AS missing
FROM texts
