WITH mentions AS (
    SELECT DISTINCT global_key, coalesce(domain_l1, 'Unknown') AS domain,
           lower(trim(regexp_replace(unnest(string_split(skills, ',')), '[\t-\r\x85\pZ]+', ' ', 'g'))) AS skill
    FROM current_postings
), named AS (
    SELECT *, count(DISTINCT global_key) OVER (PARTITION BY domain) AS with_skills FROM mentions WHERE skill <> ''
)
SELECT domain, skill, count(*) AS postings, count(*) / max(with_skills) AS share,
       row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, skill)::INTEGER AS rank
FROM named
GROUP BY domain, skill
QUALIFY rank <= 10
