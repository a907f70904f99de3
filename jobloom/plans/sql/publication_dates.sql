WITH worded AS (
    SELECT global_key, seen_at, day,
           regexp_replace(lower(regexp_replace(posted_date, '[\t-\r\x85\pZ]+', ' ', 'g')), '^reposted ', '') AS wording
    FROM dated_rows
)
SELECT global_key,
       min(CASE WHEN regexp_full_match(wording, '\d{4}-\d\d-\d\d') THEN try_cast(wording AS DATE)
                WHEN regexp_full_match(wording, '[a-z]{3} \d\d?, \d{4}') THEN try_strptime(wording, '%b %d, %Y')::DATE
                WHEN wording = 'today' THEN day
                WHEN wording = 'yesterday' THEN day - 1
                WHEN regexp_full_match(wording, '\d{1,3} (minute|hour|day|week|month)s? ago')
                THEN (seen_at - to_seconds(epoch(try_cast(replace(wording, ' ago', '') AS INTERVAL))))::DATE
           END) AS published_on,
       min(day) AS first_seen_day, (first_seen_day - published_on)::INTEGER AS lag_days
FROM worded
GROUP BY global_key
