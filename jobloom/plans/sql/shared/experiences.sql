WITH forms AS (
    SELECT DISTINCT feed_id,
           regexp_matches(lower(commitment), 'not required|no experience') AS waived,
           regexp_extract(lower(commitment), '(\d+(?:\.\d+)?)[\t-\r\x85\pZ]*-[\t-\r\x85\pZ]*(\d+(?:\.\d+)?)[\t-\r\x85\pZ]*year',
                          ['low', 'high']) AS span,
           regexp_extract(lower(commitment), '(\d+(?:\.\d+)?)[\t-\r\x85\pZ]*\+[\t-\r\x85\pZ]*year', 1) AS plus,
           regexp_extract(lower(commitment), 'more than[\t-\r\x85\pZ]*(\d+(?:\.\d+)?)[\t-\r\x85\pZ]*year', 1) AS more,
           regexp_extract(lower(commitment), '(\d+(?:\.\d+)?)[\t-\r\x85\pZ]*year', 1) AS plain
    FROM posting_feed
)
SELECT feed_id, years[1]::DOUBLE AS min_years, years[2]::DOUBLE AS max_years
FROM (
    SELECT feed_id,
           CASE WHEN waived THEN ['0', '0'] WHEN span.low <> '' THEN [span.low, span.high] WHEN plus <> '' THEN [plus]
                WHEN more <> '' THEN [more] WHEN plain <> '' THEN [plain, plain] END AS years
    FROM forms
)
