SELECT keyword, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, keyword)::INTEGER AS rank
FROM (SELECT unnest(regexp_extract_all(lower(title), '[a-z0-9+#.]{2,}')) AS keyword FROM dated_rows)
WHERE keyword NOT SIMILAR TO '\d+' AND keyword NOT IN (SELECT word FROM stop_words)
GROUP BY keyword
QUALIFY rank <= 15
