-- Each row's change on last year, in percent.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
)
SELECT row_id, (netsales - netsales_ly) / nullif(netsales_ly, 0) * 100 + 0 AS yoy_pct FROM clean
