-- Clean and typed values with the row's keys; the untouched cells are in raw.
WITH trimmed AS (
    SELECT feed_id, cycle_id, landed_at, row_no, portal, all_rows AS raw,
           regexp_replace(COLUMNS(* EXCLUDE (feed_id, cycle_id, landed_at, row_no, portal)),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM all_rows
), valued AS (
    SELECT feed_id, cycle_id, landed_at, row_no, portal, raw, trimmed,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (feed_id, cycle_id, landed_at, row_no, portal, raw)),
                                 '^(Non|non|N/A|na|NA|-|—|None|NONE|nan|<NA>|<na>|NaN|NULL|null)$', ''), '')
    FROM trimmed
), typed AS (
    SELECT *,
           coalesce(lower(source), portal) AS source_name,
           CASE WHEN regexp_full_match(
                    scraped_at, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
                THEN CASE WHEN regexp_matches(scraped_at, ':.*[Z+-]') THEN try_cast(scraped_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                          ELSE try_cast(scraped_at AS TIMESTAMP) END
           END AS seen_at,
           CASE WHEN isfinite(try_cast(tax_confidence AS DOUBLE)) THEN tax_confidence::DOUBLE END AS confidence
    FROM valued
)
SELECT *,
       seen_at::DATE AS day,
       CASE portal WHEN 'cedar' THEN job_id ELSE job_url END AS portal_key,
       coalesce(job_url, source_name || ':' || job_id,
                trim(lower(concat(source_name, ':', title, ':', company, ':', location)), ':')) AS global_key,
       concat_ws(' ', raw.title, raw.skills, raw.position, raw.employment_type, raw.industry, raw.description) AS role_text
FROM typed
