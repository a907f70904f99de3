WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, keyword, count(DISTINCT global_key) AS postings
    FROM (SELECT day, global_key, unnest(regexp_extract_all(lower(title), '[a-z0-9+#.]{2,}')) AS keyword FROM dated_rows)
    WHERE keyword NOT SIMILAR TO '\d+' AND keyword NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(before.postings, 0) AS previous_postings, this.postings - previous_postings AS gain
    FROM weekly AS this
    LEFT JOIN weekly AS before ON before.keyword = this.keyword AND before.week_start = this.week_start - 7
)
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, keyword)::INTEGER AS rank
FROM gains
WHERE gain > 0
QUALIFY rank <= 15
