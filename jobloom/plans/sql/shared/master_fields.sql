-- The unquoted fields of the well-formed CSV records, one row each.
WITH split AS (
    SELECT record_no, record, regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields
    FROM master_records
), cells AS (
    SELECT record_no, unnest(fields) AS field,
           unnest(['global_key', 'source', 'job_id', 'job_url', 'title', 'company', 'company_link', 'location', 'country',
                   'posted_date', 'num_applicants', 'work_mode', 'employment_type', 'position', 'type', 'compensation',
                   'commitment', 'skills', 'category_primary', 'domain_l1', 'domain_l2', 'domain_l3', 'tax_confidence',
                   'scraped_at', 'master_built_at']) AS column_name
    FROM split
    WHERE len(fields) = 25 AND array_to_string(fields, ',') = record AND fields[1] NOT IN ('global_key', '"global_key"')
)
SELECT record_no, column_name,
       CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END AS raw,
       regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
       nullif(regexp_replace(trimmed, '^(Non|non|N/A|na|NA|-|—|None|NONE|nan|<NA>|<na>|NaN|NULL|null)$', ''), '') AS clean,
       CASE WHEN regexp_full_match(
                clean, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            THEN CASE WHEN regexp_matches(clean, ':.*[Z+-]') THEN try_cast(clean AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                      ELSE try_cast(clean AS TIMESTAMP) END
       END AS instant
FROM cells
