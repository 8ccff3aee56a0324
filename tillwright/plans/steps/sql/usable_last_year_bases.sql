-- Each row's last-year sales, null where zero.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
)
SELECT row_id, nullif(netsales_ly, 0) AS base FROM clean
