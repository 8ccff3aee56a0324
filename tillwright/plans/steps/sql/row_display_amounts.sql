-- Each row's net sales rounded half to even, with commas between thousands.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
)
SELECT row_id, if(netsales < 0, '-', '') || format('{:,}', round_even(abs(netsales), 0)::BIGINT) AS netsales
FROM clean
