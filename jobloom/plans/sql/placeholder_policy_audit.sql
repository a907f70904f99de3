WITH cells AS (
    SELECT *, regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed
    FROM (SELECT * EXCLUDE (feed_id, cycle_id, portal, landed_at, description, industry) FROM posting_feed)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
), verdicts AS (
    SELECT column_name,
           raw SIMILAR TO '|Non|non|N/A|na|NA|-|—|None|NONE|nan|<NA>' AS upsert,
           raw SIMILAR TO 'Non|non|N/A|na|NA|-|—|None|NONE|nan|<NA>|<na>|NaN|NULL|null' OR trimmed = '' AS master,
           trimmed SIMILAR TO '|Non|non|N/A|na|NA|-|—|None|NONE|nan|<NA>|<na>|NaN|NULL|null' AS series,
           trimmed SIMILAR TO '|Non|non|N/A|na|NA|-|—|None|NONE|nan|<na>|NaN' AS highlights,
           trimmed SIMILAR TO '|None|nan|<NA>' AS overview,
           lower(trimmed) SIMILAR TO '|non|n/a|na|-|—|none|nan|<na>' AS backfill,
           lower(trimmed) SIMILAR TO '|non|n/a|na|none|nan|<na>|null' AS ensure,
           raw IS NULL OR raw SIMILAR TO '|Non|non' AND column_name IN (
               'company', 'company_link', 'location', 'posted_date', 'num_applicants', 'work_mode', 'employment_type',
               'position', 'type', 'compensation', 'commitment', 'skills', 'category_primary') AS sparsity
    FROM cells
)
SELECT policy, column_name, count(*) FILTER (missing IS NOT false) AS missing_count
FROM verdicts UNPIVOT INCLUDE NULLS (missing FOR policy IN (COLUMNS(* EXCLUDE column_name)))
GROUP BY ALL
