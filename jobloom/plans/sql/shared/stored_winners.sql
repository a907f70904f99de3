SELECT * FROM stored_rows
QUALIFY row_number() OVER (PARTITION BY global_key ORDER BY seen_at DESC NULLS LAST, portal, row_no) = 1
