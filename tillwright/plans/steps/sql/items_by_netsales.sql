-- Every item's net sales, highest first.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
)
SELECT sku, item, net::DOUBLE AS netsales
FROM (SELECT sku, item, coalesce(sum(netsales), 0) AS net FROM clean GROUP BY ALL)
ORDER BY net DESC, sku, item
