-- Each SKU's net sales and tier in every week with rows.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), sku_weeks AS (
    SELECT sku, week_end, coalesce(sum(netsales), 0) AS netsales
    FROM clean WHERE week_end IS NOT NULL GROUP BY ALL
)
SELECT
    sku, week_end, netsales::DOUBLE AS netsales,
    CASE WHEN netsales > 900 THEN 'Top Seller' WHEN netsales > 500 THEN 'Mid Performer' ELSE 'Low Performer' END AS tier
FROM sku_weeks
