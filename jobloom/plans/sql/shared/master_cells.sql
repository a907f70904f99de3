-- The winning stored rows under the master's policy: placeholders are matched before trimming.
WITH valued AS (
    SELECT global_key, source_name, seen_at, confidence,
           nullif(regexp_replace(
               COLUMNS(* EXCLUDE (global_key, source_name, seen_at, confidence, feed_id, cycle_id, landed_at, row_no)),
               '^(Non|non|N/A|na|NA|-|—|None|NONE|nan|<NA>|<na>|NaN|NULL|null)$|^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
           ), '')
    FROM (SELECT global_key, source_name, seen_at, confidence, raw.* FROM stored_winners)
)
SELECT * REPLACE (if(portal = 'cedar', it_non_it, category_primary) AS category_primary),
       concat_ws(' ', title, skills, position, employment_type, industry, description) AS role_text
FROM valued
