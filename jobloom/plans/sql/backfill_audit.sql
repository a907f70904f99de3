WITH cells AS (
    SELECT portal, updated, unnest(['category_primary', 'domain_l1', 'domain_l2', 'domain_l3']) AS column_name,
           unnest(missing[1:4]) AS filled,
           unnest([trimmed.category_primary, trimmed.domain_l1, trimmed.domain_l2, trimmed.domain_l3]) AS kept,
           unnest([category, l1, coalesce(l2, 'Other'), coalesce(l3, 'Other')]) AS computed
    FROM backfill_rows JOIN roles USING (role_text)
), expected AS (
    SELECT portal, unnest(['category_primary', 'domain_l1', 'domain_l2', 'domain_l3']) AS column_name
    FROM (VALUES ('alder'), ('birch'), ('cedar')) AS portals(portal)
)
SELECT portal, column_name, count(updated) AS row_count, count(*) FILTER (updated) AS rows_updated,
       count(*) FILTER (filled) AS cells_filled, count(*) FILTER (filled AND computed = 'Other') AS filled_with_other,
       count(*) FILTER (updated AND NOT filled AND kept <> computed) AS kept_but_different
FROM expected LEFT JOIN cells USING (portal, column_name)
GROUP BY ALL
